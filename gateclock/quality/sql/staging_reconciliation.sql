-- uses: flight_versions
SELECT * EXCLUDE (staged_rows), raw_rows - diverted_rows - staged_rows AS duplicate_rows, staged_rows
FROM (
    SELECT
        date_trunc('month', flight_date)::DATE AS flight_month,
        carrier_code,
        count() AS raw_rows,
        count() FILTER (is_diverted) AS diverted_rows,
        count(DISTINCT (flight_date, flight_number, origin_airport_code, dest_airport_code, scheduled_dep_time))
            FILTER (NOT is_diverted) AS staged_rows
    FROM flight_versions
    GROUP BY ALL
)
