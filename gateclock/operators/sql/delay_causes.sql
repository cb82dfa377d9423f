-- uses: flights
WITH whole_minutes AS (
    SELECT flight_month, round(sum(COLUMNS('^(carrier|weather|nas|security|late_aircraft)_delay_min$'))) + 0.0 AS '\1'
    FROM flights
    WHERE dep_delay_min > 15
    GROUP BY flight_month
)
SELECT
    flight_month,
    COLUMNS(* EXCLUDE (flight_month)) AS '\0_delay_min',
    carrier + weather + nas + security + late_aircraft AS total_delay_min,
    round(late_aircraft / nullif(total_delay_min, 0) * 100 * 10) / 10 AS late_aircraft_pct,
    round(COLUMNS('^(carrier|weather|nas)$') / nullif(total_delay_min, 0) * 100 * 10) / 10 AS '\1_pct',
    row_number() OVER (ORDER BY flight_month NULLS FIRST) AS sort_rank
FROM whole_minutes
