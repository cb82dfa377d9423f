-- uses: origin_delay_rates
SELECT * FROM origin_delay_rates WHERE origin_lat IS NOT NULL AND origin_lon IS NOT NULL
