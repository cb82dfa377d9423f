-- uses: carrier_months
SELECT
    carrier_code,
    carrier_name,
    flight_month AS worst_month,
    total_flights AS month_flights,
    on_time_pct AS month_on_time_pct,
    sum(on_time_flights) OVER carrier / sum(total_flights) OVER carrier * 100 AS overall_on_time_pct,
    on_time_pct - overall_on_time_pct AS gap_points
FROM carrier_months LEFT JOIN carriers USING (carrier_code)
WINDOW carrier AS (PARTITION BY carrier_code)
QUALIFY row_number() OVER (carrier ORDER BY on_time_pct, flight_month) = 1
