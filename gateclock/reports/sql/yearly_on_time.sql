-- uses: flights
SELECT
    year(flight_date)::INTEGER AS flight_year,
    count() AS total_flights,
    count() FILTER (is_on_time) AS on_time_flights,
    on_time_flights / total_flights * 100 AS on_time_pct,
    rank() OVER (ORDER BY on_time_pct DESC) AS on_time_rank
FROM flights
WHERE flight_date IS NOT NULL
GROUP BY flight_year
