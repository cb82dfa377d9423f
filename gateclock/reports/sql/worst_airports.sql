-- uses: origin_delay_rates
SELECT
    * EXCLUDE (origin_lat, origin_lon),
    row_number() OVER (ORDER BY delay_rate_pct DESC, origin_airport_code) AS worst_rank
FROM origin_delay_rates
WHERE origin_airport_code <> ''
QUALIFY worst_rank <= 10
