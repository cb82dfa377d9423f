-- uses: flights
WITH points AS (
    SELECT origin_airport_code, count() AS x, count() FILTER (is_on_time) / count() * 100 AS y
    FROM flights
    WHERE origin_airport_code IS NOT NULL AND flight_month IS NOT NULL
    GROUP BY origin_airport_code, flight_month
)
SELECT
    origin_airport_code,
    count() AS month_count,
    sum(x) / count() AS avg_monthly_departures,
    CASE WHEN count(DISTINCT x) = 1 OR count(DISTINCT y) = 1 THEN NULL
         WHEN abs(corr(y, x)) <= 1e-9 THEN 0
         ELSE corr(y, x) END AS correlation,
    if(correlation <> 0, regr_slope(y, x), correlation) AS points_per_departure
FROM points
GROUP BY origin_airport_code
HAVING month_count >= 12
