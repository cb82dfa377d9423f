-- uses: stage_flights, airport_delays
SELECT table_name, column_name, found_value, count() AS row_count, list_contains(allowed, found_value) AS accepted
FROM (
    SELECT 'stage_flights', 'cancellation_code', cancellation_code, ['A', 'B', 'C', 'D']
    FROM stage_flights
    UNION ALL
    SELECT 'stage_flights', 'delay_category', delay_category,
        ['on_time', 'minor', 'moderate', 'significant', 'severe', 'extreme']
    FROM stage_flights
    UNION ALL
    SELECT 'airport_delays', 'dominant_delay_cause', dominant_delay_cause,
        ['Late aircraft', 'Carrier', 'Weather', 'NAS / ATC']
    FROM airport_delays
) AS found (table_name, column_name, found_value, allowed)
WHERE found_value IS NOT NULL
GROUP BY ALL
