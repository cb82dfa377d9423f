-- uses: airline_performance
SELECT
    * EXCLUDE (sort_rank),
    EXISTS (
        FROM raw_flights
        WHERE loaded_at >= TIMESTAMP '2025-01-01' AND coalesce(diverted, 0) = 0
          AND date_trunc('month', flightdate)::DATE IS NOT DISTINCT FROM flight_month
    ) AS month_touched
FROM airline_performance
