-- uses: enrich_flights
SELECT
    origin_airport_code, dest_airport_code, origin_lat, origin_lon, dest_lat, dest_lon,
    count() AS total_flights,
    count(DISTINCT carrier_code) AS carrier_count,
    count() FILTER (NOT (is_cancelled OR is_delayed)) / count() * 100 AS on_time_pct,
    avg(arr_delay_min) FILTER (NOT is_cancelled) AS avg_arr_delay_min,
    median(arr_delay_min) FILTER (NOT is_cancelled) AS median_arr_delay_min
FROM enrich_flights
WHERE origin_airport_code IS NOT NULL AND dest_airport_code IS NOT NULL
GROUP BY ALL
