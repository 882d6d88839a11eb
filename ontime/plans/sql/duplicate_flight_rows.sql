-- Rows delivered more than once.
SELECT year, month, fl_date, op_unique_carrier, tail_num, op_carrier_fl_num, origin_airport_id, dest_airport_id,
       arr_delay_new, copies
FROM (SELECT year, quarter, month, day_of_month, day_of_week, fl_date, op_unique_carrier, tail_num, op_carrier_fl_num, origin_airport_id, origin_airport_seq_id, origin_city_market_id, origin, origin_city_name, origin_state_nm, dest_airport_id, dest_airport_seq_id, dest_city_market_id, dest, dest_city_name, dest_state_nm, dep_delay, dep_delay_new, dep_del15, arr_delay, arr_delay_new, arr_del15, cancelled, cancellation_code, diverted, air_time, distance, distance_group, carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay, count(*) AS copies FROM flights GROUP BY ALL)
WHERE copies >= 2
