-- The unrounded on-time rate of each known carrier and month.
-- uses: flights
SELECT
    carrier_code,
    flight_month,
    count() AS total_flights,
    count() FILTER (is_on_time) AS on_time_flights,
    on_time_flights / total_flights * 100 AS on_time_pct
FROM flights
WHERE carrier_code IS NOT NULL AND flight_month IS NOT NULL
GROUP BY carrier_code, flight_month
