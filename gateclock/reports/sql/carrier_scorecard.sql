-- uses: airline_performance
SELECT DISTINCT ON (carrier_code)
    carrier_code, carrier_name, carrier_group, flight_month, total_flights, on_time_pct, cancellation_pct,
    avg_delay_min_delayed, on_time_pct_mom_change
FROM airline_performance
WHERE carrier_code IS NOT NULL AND flight_month IS NOT NULL
ORDER BY flight_month DESC
