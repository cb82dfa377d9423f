-- uses: flights
SELECT
    count(DISTINCT flight_month) AS months_loaded,
    count() AS total_rows,
    count() FILTER (is_on_time) / nullif(count(), 0) * 100 AS on_time_pct,
    max(flight_month) AS last_updated
FROM flights
