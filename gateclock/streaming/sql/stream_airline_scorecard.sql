-- uses: airline_performance
SELECT
    flight_month, carrier_code, carrier_name, total_flights, cancelled_flights, delayed_flights, on_time_flights,
    on_time_flights / total_flights * 100 AS on_time_pct
FROM airline_performance
