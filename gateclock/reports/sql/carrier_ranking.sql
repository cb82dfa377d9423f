-- uses: flights
SELECT *, rank() OVER (ORDER BY on_time_pct DESC) AS on_time_rank
FROM (
    SELECT
        carrier_code,
        any_value(carrier_name) AS carrier_name,
        any_value(carrier_group) AS carrier_group,
        count() AS total_flights,
        count() FILTER (is_on_time) AS on_time_flights,
        on_time_flights / total_flights * 100 AS on_time_pct
    FROM flights LEFT JOIN carriers USING (carrier_code)
    WHERE carrier_code <> ''
    GROUP BY carrier_code
)
