-- uses: airline_performance
SELECT carrier_code, cause, carrier_name, delay_min
FROM (
    SELECT carrier_code, carrier_name, sum(COLUMNS('^total_(.+)_delay_min$')) AS '\1'
    FROM airline_performance
    GROUP BY carrier_code, carrier_name
) UNPIVOT INCLUDE NULLS (delay_min FOR cause IN (carrier, weather, nas, security, late_aircraft))
