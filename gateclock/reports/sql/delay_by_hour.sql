-- uses: flights
SELECT
    CASE WHEN scheduled_dep_time = 2400 THEN 0
         WHEN scheduled_dep_time BETWEEN 0 AND 2359 AND scheduled_dep_time % 100 <= 59 THEN scheduled_dep_time // 100
    END::INTEGER AS dep_hour,
    count() AS total_flights,
    count() FILTER (is_delayed) AS delayed_flights,
    delayed_flights / total_flights * 100 AS delay_rate_pct,
    coalesce(sum(late_aircraft_delay_min) FILTER (is_delayed), 0) AS late_aircraft_min,
    coalesce(sum(cause_min) FILTER (is_delayed), 0) AS all_cause_min,
    late_aircraft_min / nullif(all_cause_min, 0) * 100 AS late_aircraft_pct
FROM (
    SELECT *, list_sum([*COLUMNS('^(carrier|weather|nas|security|late_aircraft)_delay_min$')]) AS cause_min FROM flights
)
GROUP BY dep_hour
