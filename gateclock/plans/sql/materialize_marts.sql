-- uses: airline_performance, airport_delays, delay_causes
WITH airline AS (
    SELECT flight_month, count() AS airline_rows, sum(COLUMNS('^(total|delayed|on_time)_flights$'))::BIGINT
    FROM airline_performance
    GROUP BY flight_month
),
airport AS (
    SELECT flight_month, count() AS airport_rows, sum(COLUMNS('_departures$'))::BIGINT
    FROM airport_delays
    GROUP BY flight_month
)
SELECT airline.*, airport.* EXCLUDE (flight_month), (sort_rank IS NOT NULL)::BIGINT AS cause_rows, total_delay_min
FROM airline
JOIN airport ON airport.flight_month IS NOT DISTINCT FROM airline.flight_month
LEFT JOIN delay_causes ON delay_causes.flight_month IS NOT DISTINCT FROM airline.flight_month
