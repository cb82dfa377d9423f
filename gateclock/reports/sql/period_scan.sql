WITH settings AS (
    SELECT run_id, interval_start - INTERVAL 1 MONTH AS anchored, if(json_valid(conf), conf, '{}') AS conf
    FROM load_runs
),
periods AS (
    SELECT
        run_id,
        CASE WHEN NOT list_has_all(json_keys(conf), ['year', 'month']) THEN 'anchor'
             WHEN regexp_full_match((conf -> 'year')::VARCHAR, '-?[0-9]{1,9}|"[0-9]{1,9}"')
              AND regexp_full_match((conf -> 'month')::VARCHAR, '-?[0-9]{1,9}|"[0-9]{1,9}"') THEN 'conf'
             ELSE 'invalid' END AS period_source,
        CASE period_source WHEN 'conf' THEN (conf ->> 'year')::INTEGER
                           WHEN 'anchor' THEN year(anchored)::INTEGER END AS period_year,
        CASE period_source WHEN 'conf' THEN (conf ->> 'month')::INTEGER
                           WHEN 'anchor' THEN month(anchored)::INTEGER END AS period_month
    FROM settings
)
SELECT
    periods.*, count(loaded_at) AS raw_rows, min(flightdate) AS first_flight_date, max(flightdate) AS last_flight_date
FROM periods LEFT JOIN raw_flights USING (period_year, period_month)
GROUP BY ALL
