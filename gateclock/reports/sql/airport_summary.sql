-- uses: origin_totals
SELECT * EXCLUDE (is_all_time, flight_month) FROM origin_totals WHERE is_all_time
