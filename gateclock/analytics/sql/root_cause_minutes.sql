-- Walks each rotation leg by leg. The lists hold carrier, weather, NAS, security and untraced minutes.
-- uses: legs
WITH RECURSIVE amounts AS (
    SELECT
        tail_number, flight_date, flight_month, leg_no, origin_airport_code, dest_airport_code,
        greatest(late_aircraft_delay_min, 0) AS late,
        [greatest(own, 0) FOR own IN [carrier_delay_min, weather_delay_min, nas_delay_min, security_delay_min, 0]]
            AS direct
    FROM legs
),
walked AS (
    SELECT *, [0, 0, 0, 0, late] AS added FROM amounts WHERE leg_no = 1
    UNION ALL
    SELECT
        leg.*,
        if(
            inbound.dest_airport_code = leg.origin_airport_code AND inbound.total > 0,
            [leg.late * (inbound.direct[i] + inbound.added[i]) / inbound.total FOR i IN range(1, 6)],
            [0, 0, 0, 0, leg.late]
        )
    FROM (SELECT *, list_sum(direct || added) AS total FROM walked) AS inbound
    JOIN amounts AS leg USING (tail_number, flight_date)
    WHERE leg.leg_no = inbound.leg_no + 1
)
SELECT flight_month, root_cause, sum(direct_min) AS direct_min, sum(inherited_min) AS inherited_min
FROM (
    SELECT
        flight_month,
        unnest(['carrier', 'weather', 'nas', 'security', 'untraced']) AS root_cause,
        unnest(direct) AS direct_min,
        unnest(added) AS inherited_min
    FROM walked
)
GROUP BY flight_month, root_cause
