-- uses: airline_performance
SELECT carrier_code, flight_month, carrier_name, total_flights, on_time_pct
FROM airline_performance
WHERE year(flight_month) BETWEEN 2019 AND 2025
