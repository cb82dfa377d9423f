-- uses: flights
WITH cells AS (
    SELECT carrier_code, origin_airport_code, flight_month, count() AS flights, count() FILTER (is_on_time) AS on_time
    FROM flights
    WHERE carrier_code <> '' AND origin_airport_code <> '' AND flight_month IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT own.*, sum(rival.on_time) / sum(rival.flights) AS rival_rate
    FROM cells AS own JOIN cells AS rival USING (origin_airport_code, flight_month)
    WHERE own.carrier_code <> rival.carrier_code
    GROUP BY ALL
)
SELECT
    carrier_code,
    carrier_name,
    sum(flights)::BIGINT AS compared_flights,
    sum(on_time) / compared_flights * 100 AS on_time_pct,
    sum(flights * rival_rate) / compared_flights * 100 AS rivals_on_time_pct,
    on_time_pct - rivals_on_time_pct AS edge_points
FROM compared LEFT JOIN carriers USING (carrier_code)
GROUP BY carrier_code, carrier_name
