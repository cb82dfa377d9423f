-- Unrounded figures of each origin label, per month and, where is_all_time holds, over all months.
-- uses: flights
WITH summed AS (
    SELECT
        grouping(flight_month) = 1 AS is_all_time,
        flight_month, origin_airport_code, origin_city, origin_state,
        count() AS total_departures,
        count() FILTER (is_delayed) AS delayed_departures,
        avg(dep_delay_min) FILTER (is_delayed) AS avg_delay_min,
        sum(COLUMNS('^(late_aircraft|carrier|weather|nas)_delay_min$')) AS '\1'
    FROM flights
    GROUP BY origin_airport_code, origin_city, origin_state, ROLLUP (flight_month)
)
SELECT
    is_all_time, flight_month, origin_airport_code, airport_name AS origin_airport_name, origin_city, origin_state,
    latitude AS origin_lat, longitude AS origin_lon, total_departures, delayed_departures,
    delayed_departures / total_departures * 100 AS delay_rate_pct,
    avg_delay_min,
    -- The labels of the causes, in the order in which they win ties.
    CASE
        WHEN late_aircraft >= carrier AND late_aircraft >= weather AND late_aircraft >= nas THEN 'Late aircraft'
        WHEN carrier >= weather AND carrier >= nas THEN 'Carrier'
        WHEN weather >= nas THEN 'Weather'
        ELSE 'NAS / ATC'
    END AS dominant_delay_cause
FROM summed LEFT JOIN airports ON airport_code = origin_airport_code
