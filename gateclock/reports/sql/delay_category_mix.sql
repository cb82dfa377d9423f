-- uses: flights
SELECT
    flight_month,
    carrier_group,
    delay_category,
    count() AS flights,
    count() FILTER (is_cancelled) AS cancelled_flights,
    count() / sum(count()) OVER (PARTITION BY flight_month, carrier_group) * 100 AS share_pct
FROM flights LEFT JOIN carriers USING (carrier_code)
GROUP BY flight_month, carrier_group, delay_category
