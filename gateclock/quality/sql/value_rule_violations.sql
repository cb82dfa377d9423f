-- uses: flights
WITH timed AS (
    SELECT
        *,
        [scheduled_dep_time, actual_dep_time, scheduled_arr_time, actual_arr_time] AS clock,
        [CASE WHEN t BETWEEN 0 AND 2400 AND t % 100 < 60 THEN t - t // 100 * 40 END FOR t IN clock] AS minutes,
        abs(minutes[2] - minutes[1] - dep_delay_min) % 1440 AS dep_gap,
        abs(minutes[4] - minutes[3] - arr_delay_min) % 1440 AS arr_gap,
        list_sum([0, carrier_delay_min, weather_delay_min, nas_delay_min, security_delay_min, late_aircraft_delay_min])
            AS explained,
        count() OVER (PARTITION BY flight_month, carrier_code) AS total_flights
    FROM flights
),
broken AS (
    SELECT flight_month, carrier_code, total_flights, unnest([
        CASE WHEN list_count(minutes) < list_count(clock) THEN 'impossible_clock_time' END,
        CASE WHEN dep_gap BETWEEN 1 AND 1439 THEN 'departure_delay_off_the_clock' END,
        CASE WHEN arr_gap BETWEEN 1 AND 1439 THEN 'arrival_delay_off_the_clock' END,
        CASE WHEN arr_delay_min >= 15 AND abs(explained - arr_delay_min) >= 1 THEN 'causes_do_not_add_up' END,
        CASE WHEN arr_delay_min < 15 AND explained <> 0 THEN 'causes_without_late_arrival' END,
        CASE WHEN NOT is_cancelled AND dep_delay_min IS NULL THEN 'flown_without_departure_delay' END,
        CASE WHEN is_cancelled AND actual_arr_time IS NOT NULL THEN 'cancelled_but_arrived' END,
        CASE WHEN is_cancelled AND (cancellation_code SIMILAR TO '[A-D]') IS NOT TRUE
            THEN 'cancelled_without_reason' END,
        CASE WHEN NOT is_cancelled AND cancellation_code IS NOT NULL THEN 'reason_without_cancellation' END
    ]) AS rule
    FROM timed
)
SELECT flight_month, carrier_code, rule, count() AS violations, violations / total_flights * 100 AS share_pct
FROM broken
WHERE rule IS NOT NULL
GROUP BY flight_month, carrier_code, rule, total_flights
