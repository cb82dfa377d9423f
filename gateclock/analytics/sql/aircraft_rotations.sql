-- uses: legs
SELECT
    leg.flight_date, leg.carrier_code, leg.flight_number, leg.origin_airport_code, leg.dest_airport_code,
    leg.scheduled_dep_time, leg.tail_number, leg.leg_no,
    inbound.leg_no IS NOT NULL AS is_connected,
    inbound.origin_airport_code AS inbound_origin,
    inbound.arr_delay_min AS inbound_arr_delay_min,
    leg.dep_delay_min,
    leg.late_aircraft_delay_min
FROM legs AS leg
LEFT JOIN legs AS inbound
    ON inbound.tail_number = leg.tail_number AND inbound.flight_date = leg.flight_date
    AND inbound.leg_no = leg.leg_no - 1 AND inbound.dest_airport_code = leg.origin_airport_code
