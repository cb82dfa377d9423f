-- uses: flights
SELECT
    flight_month,
    carrier_code,
    cancellation_reason,
    count() AS cancelled_flights,
    count() / sum(count()) OVER (PARTITION BY flight_month, carrier_code) * 100 AS share_pct
FROM flights
LEFT JOIN (VALUES ('A', 'Carrier'), ('B', 'Weather'), ('C', 'National Air System'), ('D', 'Security'))
    AS reasons (cancellation_code, cancellation_reason) USING (cancellation_code)
WHERE is_cancelled
GROUP BY flight_month, carrier_code, cancellation_reason
