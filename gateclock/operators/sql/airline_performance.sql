-- uses: flights
WITH counted AS (
    SELECT
        flight_month,
        carrier_code,
        count() AS total_flights,
        count() FILTER (is_cancelled) AS cancelled_flights,
        count() FILTER (is_delayed) AS delayed_flights,
        count() FILTER (is_on_time) AS on_time_flights,
        round(on_time_flights / total_flights * 100 * 10) / 10 AS on_time_pct,
        round(cancelled_flights / total_flights * 100 * 100) / 100 AS cancellation_pct,
        round(avg(dep_delay_min) FILTER (is_delayed) * 10) / 10 AS avg_delay_min_delayed,
        round(sum(COLUMNS('^(?:carrier|weather|nas|security|late_aircraft)_delay_min$'))) + 0.0 AS 'total_\0'
    FROM flights
    GROUP BY flight_month, carrier_code
)
SELECT
    flight_month,
    carrier_code,
    carriers.* EXCLUDE (carrier_code),
    counted.* EXCLUDE (flight_month, carrier_code),
    round((on_time_pct - lag(on_time_pct) OVER history) * 10) / 10 + 0.0 AS on_time_pct_mom_change,
    rank() OVER (ORDER BY flight_month DESC NULLS LAST, on_time_pct DESC) AS sort_rank
FROM counted LEFT JOIN carriers USING (carrier_code)
WINDOW history AS (PARTITION BY carrier_code ORDER BY flight_month NULLS FIRST)
