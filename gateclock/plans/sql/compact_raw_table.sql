WITH kept AS (
    SELECT
        * EXCLUDE (period_year, period_month, run_id, loaded_at),
        count() AS copies,
        first(make_date(period_year, period_month, 1) ORDER BY loaded_at, period_year, period_month) AS filed_under
    FROM raw_flights
    GROUP BY ALL
)
SELECT
    date_trunc('month', flightdate)::DATE AS flight_month,
    sum(copies)::BIGINT AS rows_before,
    count() AS rows_after,
    count() FILTER (filed_under IS DISTINCT FROM date_trunc('month', flightdate)::DATE) AS rows_refiled
FROM kept
GROUP BY flight_month
