-- uses: origin_totals
SELECT *, rank() OVER (ORDER BY flight_month DESC NULLS LAST, delay_rate_pct DESC) AS sort_rank
FROM (
    SELECT * EXCLUDE (is_all_time) REPLACE (
        round(delay_rate_pct * 10) / 10 AS delay_rate_pct, round(avg_delay_min * 10) / 10 AS avg_delay_min
    )
    FROM origin_totals
    WHERE NOT is_all_time
)
