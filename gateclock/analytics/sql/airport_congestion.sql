-- uses: flights
WITH scheduled AS (
    SELECT
        origin_airport_code,
        is_delayed,
        flight_date + to_hours(scheduled_dep_time // 100) + to_minutes(scheduled_dep_time % 100) AS moment
    FROM flights
    WHERE NOT is_cancelled AND flight_date IS NOT NULL AND origin_airport_code IS NOT NULL
      AND scheduled_dep_time BETWEEN 0 AND 2400 AND scheduled_dep_time % 100 < 60
),
counted AS (
    SELECT *, count() OVER nearby - 1 AS nearby_departures
    FROM scheduled
    WINDOW nearby AS (
        PARTITION BY origin_airport_code ORDER BY moment
        RANGE BETWEEN INTERVAL 30 MINUTE PRECEDING AND INTERVAL 30 MINUTE FOLLOWING
    )
)
SELECT
    origin_airport_code,
    nearby_departures,
    count() AS flights,
    count() FILTER (is_delayed) AS delayed_flights,
    delayed_flights / count() * 100 AS delay_rate_pct
FROM counted
GROUP BY origin_airport_code, nearby_departures
