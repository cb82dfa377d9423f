-- uses: flight_versions
SELECT
    flight_date, carrier_code, flight_number, origin_airport_code, dest_airport_code, scheduled_dep_time,
    count() AS raw_rows,
    count(DISTINCT (dep_delay_min, is_cancelled, is_diverted)) AS outcomes,
    count(DISTINCT run_id) AS loads,
    min(dep_delay_min) AS min_dep_delay,
    max(dep_delay_min) AS max_dep_delay,
    count(DISTINCT is_delayed) = 2 AS delayed_disputed,
    count(DISTINCT is_cancelled) = 2 AS cancelled_disputed,
    count(DISTINCT is_diverted) = 2 AS diverted_disputed
FROM flight_versions
GROUP BY ALL
HAVING outcomes > 1
