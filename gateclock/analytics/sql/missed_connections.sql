-- uses: stage_flights
WITH timed AS (
    SELECT
        *,
        (flight_date - DATE '1970-01-01') * 1440 AS day_start,
        day_start + scheduled_dep_time // 100 * 60 + scheduled_dep_time % 100 AS leaves,
        day_start + scheduled_arr_time // 100 * 60 + scheduled_arr_time % 100
            + CASE WHEN scheduled_arr_time < scheduled_dep_time THEN 1440 ELSE 0 END AS lands
    FROM stage_flights
    WHERE carrier_code <> '' AND origin_airport_code <> '' AND dest_airport_code <> ''
      AND scheduled_dep_time BETWEEN 0 AND 2400 AND scheduled_dep_time % 100 < 60
      AND scheduled_arr_time BETWEEN 0 AND 2400 AND scheduled_arr_time % 100 < 60
),
pairs AS (
    SELECT
        inbound.dest_airport_code AS airport_code,
        inbound.carrier_code,
        inbound.is_cancelled OR onward.is_cancelled AS is_cancelled,
        onward.leaves - inbound.lands + coalesce(onward.dep_delay_min, 0) - coalesce(inbound.arr_delay_min, 0) AS gap
    FROM timed AS inbound
    JOIN timed AS onward
      ON onward.carrier_code = inbound.carrier_code AND onward.origin_airport_code = inbound.dest_airport_code
    WHERE onward.leaves - inbound.lands BETWEEN 30 AND 180 AND onward.dest_airport_code <> inbound.origin_airport_code
)
SELECT
    airport_code,
    carrier_code,
    count() AS connections,
    count() FILTER (is_cancelled) AS cancelled_connections,
    count() FILTER (NOT is_cancelled AND gap < 30) AS missed_connections,
    (cancelled_connections + missed_connections) / connections * 100 AS broken_pct
FROM pairs
GROUP BY airport_code, carrier_code
