-- uses: flights
SELECT
    ['carrier_state', 'carrier', 'state', 'all'][grouping(carrier_code, origin_state) + 1] AS slice_level,
    carrier_code,
    origin_state,
    count() AS total_flights,
    count() FILTER (is_on_time) / count() * 100 AS on_time_pct,
    avg(dep_delay_min) FILTER (is_delayed) AS avg_delay_min,
    count() FILTER (is_cancelled) / count() * 100 AS cancellation_pct
FROM flights
GROUP BY CUBE (carrier_code, origin_state)
HAVING count() > 0
