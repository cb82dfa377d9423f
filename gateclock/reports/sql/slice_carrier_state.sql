-- uses: flights
SELECT
    flight_month,
    count() AS total_flights,
    count() FILTER (is_on_time) / count() * 100 AS on_time_pct,
    avg(dep_delay_min) FILTER (is_delayed) AS avg_delay_min,
    count() FILTER (is_cancelled) / count() * 100 AS cancellation_pct
FROM flights
WHERE carrier_code IN ('QV', 'NA', '7E') AND origin_state IN ('PL', 'WE', 'OS')
GROUP BY flight_month
