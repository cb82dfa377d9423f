-- uses: flights
SELECT
    count() AS total_flights,
    count() FILTER (is_on_time) / nullif(count(), 0) * 100 AS on_time_pct,
    avg(dep_delay_min) FILTER (is_delayed) AS avg_delay_min,
    count() FILTER (is_cancelled) / nullif(count(), 0) * 100 AS cancellation_pct
FROM flights
