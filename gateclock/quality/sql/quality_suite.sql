-- uses: stage_flights, airline_performance, airport_delays, delay_causes
SELECT *, failures = 0 AS passed
FROM (
    SELECT 'stage_flights', 'flight_date', 'not_null', count() - count(flight_date) FROM stage_flights
    UNION ALL
    SELECT 'stage_flights', 'carrier_code', 'not_null', count() - count(carrier_code) FROM stage_flights
    UNION ALL
    SELECT 'stage_flights', 'origin_airport_code', 'not_null', count() - count(origin_airport_code) FROM stage_flights
    UNION ALL
    SELECT 'stage_flights', 'dest_airport_code', 'not_null', count() - count(dest_airport_code) FROM stage_flights
    UNION ALL
    SELECT 'airline_performance', 'flight_month', 'not_null', count() - count(flight_month) FROM airline_performance
    UNION ALL
    SELECT 'airline_performance', 'carrier_code', 'not_null', count() - count(carrier_code) FROM airline_performance
    UNION ALL
    SELECT 'airport_delays', 'origin_airport_code', 'not_null', count() - count(origin_airport_code) FROM airport_delays
    UNION ALL
    SELECT 'delay_causes', 'flight_month', 'not_null', count() - count(flight_month) FROM delay_causes
    UNION ALL
    SELECT 'delay_causes', 'flight_month', 'unique', count()
    FROM (SELECT flight_month FROM delay_causes GROUP BY flight_month HAVING count(flight_month) > 1)
) AS tests (table_name, column_name, check_name, failures)
