-- uses: carrier_months
WITH usual AS (
    SELECT carrier_code, avg(on_time_pct) AS mean_pct, stddev_samp(on_time_pct) AS stddev_pct
    FROM carrier_months
    GROUP BY carrier_code
    HAVING count(DISTINCT on_time_pct) > 1
)
SELECT * EXCLUDE (on_time_flights), (on_time_pct - mean_pct) / stddev_pct AS z_score
FROM carrier_months JOIN usual USING (carrier_code)
WHERE z_score < -2.5
