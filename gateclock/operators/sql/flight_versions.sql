-- Every raw row, diverted or not, cleaned and flagged.
WITH bare AS (
    SELECT
        regexp_replace(
            COLUMNS('^(reporting_airline|tail_number|origin.*|dest.*|cancellationcode)$'),
            '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'
        ) AS '\1',
        * EXCLUDE (
            reporting_airline, tail_number, origin, origincityname, originstate, dest, destcityname, deststate,
            cancellationcode
        )
    FROM raw_flights
)
SELECT
    flightdate AS flight_date,
    reporting_airline AS carrier_code,
    tail_number,
    flight_number_reporting_airline AS flight_number,
    origin AS origin_airport_code,
    origincityname AS origin_city,
    originstate AS origin_state,
    dest AS dest_airport_code,
    destcityname AS dest_city,
    deststate AS dest_state,
    crsdeptime AS scheduled_dep_time,
    deptime AS actual_dep_time,
    depdelay AS dep_delay_min,
    depdelayminutes AS dep_delay_min_abs,
    crsarrtime AS scheduled_arr_time,
    arrtime AS actual_arr_time,
    arrdelay AS arr_delay_min,
    arrdelayminutes AS arr_delay_min_abs,
    cancelled IS NOT DISTINCT FROM 1 AS is_cancelled,
    nullif(cancellationcode, '') AS cancellation_code,
    carrierdelay AS carrier_delay_min,
    weatherdelay AS weather_delay_min,
    nasdelay AS nas_delay_min,
    securitydelay AS security_delay_min,
    lateaircraftdelay AS late_aircraft_delay_min,
    airtime AS air_time_min,
    distance AS distance_miles,
    (depdelay > 15) IS TRUE AS is_delayed,
    -- The delay categories with their inclusive upper bounds in minutes.
    CASE
        WHEN coalesce(depdelay, 0) <= 0 THEN 'on_time'
        WHEN depdelay <= 15 THEN 'minor'
        WHEN depdelay <= 30 THEN 'moderate'
        WHEN depdelay <= 60 THEN 'significant'
        WHEN depdelay <= 120 THEN 'severe'
        ELSE 'extreme'
    END AS delay_category,
    (diverted <> 0) IS TRUE AS is_diverted,
    run_id,
    loaded_at
FROM bare
