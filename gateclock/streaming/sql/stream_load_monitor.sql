SELECT
    loaded_at::DATE AS load_day,
    count() AS raw_rows,
    count() - count(flightdate || reporting_airline || origin || dest) AS null_key_rows,
    count(reporting_airline) - count(carrier_code) AS unknown_carrier_rows,
    count() FILTER (flightdate < make_date(period_year, period_month, 1)) AS late_rows,
    min(flightdate) AS oldest_flight_date
FROM raw_flights
LEFT JOIN carriers
    ON carrier_code = regexp_replace(reporting_airline, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')
GROUP BY load_day
