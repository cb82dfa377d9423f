-- uses: aircraft_rotations
WITH RECURSIVE walked AS (
    SELECT
        flight_date, carrier_code, flight_number, origin_airport_code, dest_airport_code, scheduled_dep_time,
        tail_number, dep_delay_min AS root_dep_delay_min, 0::BIGINT AS knock_on_flights, 0::DOUBLE AS knock_on_min,
        dest_airport_code AS last_airport_code, leg_no AS root_no
    FROM aircraft_rotations
    WHERE (is_connected AND late_aircraft_delay_min > 0) IS NOT TRUE
    UNION ALL
    SELECT walked.* REPLACE (
        knock_on_flights + 1 AS knock_on_flights,
        knock_on_min + late_aircraft_delay_min AS knock_on_min,
        follower.dest_airport_code AS last_airport_code
    )
    FROM walked JOIN aircraft_rotations AS follower USING (tail_number, flight_date)
    WHERE leg_no = root_no + knock_on_flights + 1 AND is_connected AND late_aircraft_delay_min > 0
)
SELECT DISTINCT ON (tail_number, flight_date, root_no) * EXCLUDE (root_no)
FROM walked
WHERE knock_on_flights > 0
ORDER BY knock_on_flights DESC
