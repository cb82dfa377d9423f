-- uses: stage_flights
SELECT * EXCLUDE (city, state)
FROM stage_flights
NATURAL LEFT JOIN carriers
LEFT JOIN airports AS origins (origin_airport_code, origin_airport_name, city, state, origin_lat, origin_lon)
    USING (origin_airport_code)
LEFT JOIN airports AS dests (dest_airport_code, dest_airport_name, city, state, dest_lat, dest_lon)
    USING (dest_airport_code)
