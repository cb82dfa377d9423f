-- Each origin code over all time, with what the lookup knows about it.
-- uses: flights
SELECT
    origin_airport_code,
    any_value(airport_name) AS origin_airport_name,
    any_value(latitude) AS origin_lat,
    any_value(longitude) AS origin_lon,
    count() AS total_departures,
    count() FILTER (is_delayed) AS delayed_departures,
    delayed_departures / total_departures * 100 AS delay_rate_pct
FROM flights LEFT JOIN airports ON airport_code = origin_airport_code
GROUP BY origin_airport_code
