-- uses: delay_causes
SELECT cause, delay_min, delay_min / nullif(sum(delay_min) OVER (), 0) * 100 AS share_pct
FROM (SELECT sum(COLUMNS('^(carrier|weather|nas|security|late_aircraft)_delay_min$')) AS '\1' FROM delay_causes)
UNPIVOT INCLUDE NULLS (delay_min FOR cause IN (COLUMNS(*)))
