SELECT
    period_year,
    period_month,
    count() AS raw_rows,
    count(DISTINCT run_id) AS loads,
    count() FILTER (flightdate < make_date(period_year, period_month, 1)) AS late_rows,
    count() - count(flightdate) AS undated_rows
FROM raw_flights
GROUP BY ALL
