-- uses: flights
SELECT
    flight_month,
    count() FILTER (is_quarantined) AS quarantined_flights,
    count() FILTER (NOT is_quarantined) AS published_flights,
    count() FILTER (NOT is_quarantined AND is_on_time) AS published_on_time_flights
FROM (
    SELECT *, (flight_date || carrier_code || origin_airport_code || dest_airport_code) IS NULL AS is_quarantined
    FROM flights
)
GROUP BY flight_month
