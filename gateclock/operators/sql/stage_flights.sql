-- The first undiverted version of each flight when all rows are sorted by all columns.
-- uses: flight_versions
SELECT
    DISTINCT ON (flight_date, carrier_code, flight_number, origin_airport_code, dest_airport_code, scheduled_dep_time)
    * EXCLUDE (is_diverted, run_id, loaded_at)
FROM flight_versions
WHERE NOT is_diverted
ORDER BY ALL NULLS LAST
