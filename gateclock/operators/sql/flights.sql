-- Staged flights with their month and on-time flag.
-- uses: stage_flights
SELECT *, date_trunc('month', flight_date)::DATE AS flight_month, NOT (is_cancelled OR is_delayed) AS is_on_time
FROM stage_flights
