-- Each aircraft's legs of a day, numbered in order.
-- uses: flights
SELECT
    *,
    row_number() OVER (
        PARTITION BY tail_number, flight_date
        ORDER BY scheduled_dep_time, carrier_code, flight_number, origin_airport_code, dest_airport_code
    ) AS leg_no
FROM flights
WHERE NOT is_cancelled
  AND tail_number <> ''
  AND COLUMNS('^(flight_date|carrier_code|flight_number|.+_airport_code|scheduled_dep_time)$') IS NOT NULL
