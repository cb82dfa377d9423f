-- Stages each month anew as of every day on which rows were loaded for it.
-- uses: flight_versions
WITH versions AS (
    SELECT * EXCLUDE (is_diverted, run_id), date_trunc('month', flight_date)::DATE AS flight_month
    FROM flight_versions
    WHERE NOT is_diverted
),
staged AS (
    SELECT DISTINCT ON (
        changed_on, flight_date, carrier_code, flight_number, origin_airport_code, dest_airport_code, scheduled_dep_time
    ) changed_on, versions.*
    FROM versions
    JOIN (SELECT DISTINCT flight_month AS month, loaded_at::DATE AS changed_on FROM versions)
        ON flight_month IS NOT DISTINCT FROM month AND loaded_at::DATE <= changed_on
    ORDER BY ALL NULLS LAST
),
changed AS (
    SELECT flight_month, changed_on, count() AS flights, count() FILTER (NOT (is_delayed OR is_cancelled)) AS on_time
    FROM staged
    GROUP BY flight_month, changed_on
    QUALIFY [flights, on_time]
        IS DISTINCT FROM lag([flights, on_time]) OVER (PARTITION BY flight_month ORDER BY changed_on)
)
SELECT
    flight_month,
    changed_on,
    flights - lag(flights, 1, 0) OVER history AS added_flights,
    flights AS total_flights,
    on_time / flights * 100 AS on_time_pct,
    on_time_pct - lag(on_time / flights * 100) OVER history AS revision_points
FROM changed
WINDOW history AS (PARTITION BY flight_month ORDER BY changed_on)
