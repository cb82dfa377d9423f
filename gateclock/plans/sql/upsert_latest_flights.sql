-- uses: flight_versions
WITH newest AS (
    SELECT
        *,
        (flight_date, carrier_code, flight_number, origin_airport_code, dest_airport_code, scheduled_dep_time) AS flight
    FROM flight_versions
    QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY flight)
)
SELECT DISTINCT ON (flight) * EXCLUDE (is_diverted, run_id, flight)
FROM newest
WHERE NOT is_diverted
ORDER BY ALL NULLS LAST
