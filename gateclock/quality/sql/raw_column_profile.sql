SELECT
    period_year,
    period_month,
    column_name,
    count() AS total_rows,
    count() - count(cell) AS null_rows,
    count() FILTER (regexp_matches(cell, '^[\t-\r\x{85}\p{Z}]*$')) AS blank_rows,
    count() FILTER (regexp_matches(cell, '^$|^[\t-\r\x{85}\p{Z}]|[\t-\r\x{85}\p{Z}]$')) - blank_rows AS padded_rows,
    count(DISTINCT cell) AS distinct_values
FROM (
    SELECT period_year, period_month, COLUMNS(* EXCLUDE (period_year, period_month, run_id, loaded_at))::VARCHAR
    FROM raw_flights
) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (period_year, period_month))))
GROUP BY period_year, period_month, column_name
