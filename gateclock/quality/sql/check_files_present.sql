SELECT
    year(first_day)::INTEGER AS period_year,
    month(first_day)::INTEGER AS period_month,
    count(file_id) AS deliveries,
    count(DISTINCT file_name) AS file_names,
    max(landed_at) AS last_landed_at,
    deliveries > 0 AS is_present
FROM generate_series(DATE '2019-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) AS expected (first_day)
LEFT JOIN flight_extracts AS file ON file.period_year = year(first_day) AND file.period_month = month(first_day)
GROUP BY first_day
