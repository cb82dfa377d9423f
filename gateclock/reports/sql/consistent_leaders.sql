-- uses: flights
WITH scores (entity_type, entity_code, flight_year, score) AS (
    SELECT 'carrier', carrier_code, year(flight_date), count() FILTER (is_on_time) / count() * 100
    FROM flights
    GROUP BY ALL
    UNION ALL
    SELECT 'airport', origin_airport_code, year(flight_date), avg(dep_delay_min)
    FROM flights
    WHERE is_delayed
    GROUP BY ALL
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY entity_type, flight_year ORDER BY score DESC) AS place
    FROM scores
    WHERE entity_code <> '' AND flight_year IS NOT NULL
)
SELECT
    entity_type, entity_code, count() FILTER (place <= 3) AS years_in_top, count() AS years_ranked,
    min(place) AS best_rank
FROM ranked
GROUP BY ALL
HAVING best_rank <= 3
