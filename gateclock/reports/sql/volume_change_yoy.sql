-- uses: flights
WITH national AS (
    SELECT flight_month, count() AS total_flights, count() FILTER (is_on_time) / count() * 100 AS on_time_pct
    FROM flights
    WHERE flight_month IS NOT NULL
    GROUP BY flight_month
)
SELECT
    later.*,
    earlier.total_flights AS prior_flights,
    earlier.on_time_pct AS prior_on_time_pct,
    (later.total_flights - prior_flights) / prior_flights * 100 AS volume_change_pct,
    later.on_time_pct - prior_on_time_pct AS on_time_change_points
FROM national AS later
LEFT JOIN national AS earlier ON earlier.flight_month = later.flight_month - INTERVAL 12 MONTH
