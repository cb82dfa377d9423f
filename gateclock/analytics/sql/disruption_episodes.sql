-- uses: flights
WITH RECURSIVE bad_days AS (
    SELECT carrier_code, flight_date
    FROM flights
    WHERE carrier_code IS NOT NULL AND flight_date IS NOT NULL
    GROUP BY ALL
    HAVING count() FILTER (is_on_time) < count() / 2
),
episodes AS (
    SELECT *, flight_date AS start_date
    FROM (FROM bad_days EXCEPT SELECT carrier_code, flight_date + 1 FROM bad_days)
    UNION ALL
    SELECT bad_days.*, start_date
    FROM episodes
    JOIN bad_days ON bad_days.carrier_code = episodes.carrier_code AND bad_days.flight_date = episodes.flight_date + 1
)
SELECT
    carrier_code,
    start_date,
    max(flight_date) AS end_date,
    count(DISTINCT flight_date) AS episode_days,
    count() AS total_flights,
    count() FILTER (is_cancelled) AS cancelled_flights,
    count() FILTER (is_delayed) AS delayed_flights
FROM episodes JOIN flights USING (carrier_code, flight_date)
GROUP BY ALL
