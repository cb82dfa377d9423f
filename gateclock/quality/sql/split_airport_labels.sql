-- uses: stage_flights
SELECT
    origin_airport_code,
    origin_city,
    origin_state,
    count() AS departures,
    min(flight_date) AS first_flight_date,
    max(flight_date) AS last_flight_date,
    row_number() OVER (PARTITION BY origin_airport_code ORDER BY count() DESC, origin_city, origin_state) = 1
        AS is_usual
FROM stage_flights
WHERE origin_airport_code IS NOT NULL
GROUP BY origin_airport_code, origin_city, origin_state
QUALIFY count() OVER (PARTITION BY origin_airport_code) >= 2
