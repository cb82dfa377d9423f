-- uses: stage_flights
SELECT
    code_role,
    missing_code,
    count() AS flights,
    count() / (SELECT count() FROM stage_flights) * 100 AS share_pct,
    min(flight_date) AS first_flight_date,
    max(flight_date) AS last_flight_date
FROM (
    SELECT 'carrier', carrier_code, flight_date FROM stage_flights ANTI JOIN carriers USING (carrier_code)
    UNION ALL
    SELECT 'origin', origin_airport_code, flight_date
    FROM stage_flights ANTI JOIN airports ON airport_code = origin_airport_code
    UNION ALL
    SELECT 'dest', dest_airport_code, flight_date
    FROM stage_flights ANTI JOIN airports ON airport_code = dest_airport_code
) AS unmatched (code_role, missing_code, flight_date)
WHERE missing_code IS NOT NULL
GROUP BY code_role, missing_code
