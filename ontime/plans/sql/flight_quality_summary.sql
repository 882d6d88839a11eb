-- Rule failures and exact repeats per stored year and month.
WITH d AS (SELECT year, month, count(*) AS n FROM (SELECT DISTINCT year, quarter, month, day_of_month, day_of_week, fl_date, op_unique_carrier, tail_num, op_carrier_fl_num, origin_airport_id, origin_airport_seq_id, origin_city_market_id, origin, origin_city_name, origin_state_nm, dest_airport_id, dest_airport_seq_id, dest_city_market_id, dest, dest_city_name, dest_state_nm, dep_delay, dep_delay_new, dep_del15, arr_delay, arr_delay_new, arr_del15, cancelled, cancellation_code, diverted, air_time, distance, distance_group, carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay FROM flights) GROUP BY ALL)
SELECT f.year, f.month, count(*) AS rows,
       count(*) FILTER (WHERE f.year IS NULL) AS missing_year,
       count(*) FILTER (WHERE origin_airport_id IS NULL) AS missing_origin,
       count(*) FILTER (WHERE dest_airport_id IS NULL) AS missing_dest,
       count(*) FILTER (WHERE fl_date IS NULL) AS missing_date,
       count(*) FILTER (WHERE fl_date IS NOT NULL AND NOT (fl_date = trim(fl_date) AND try_strptime(fl_date, '%m/%d/%Y %I:%M:%S %p') IS NOT NULL)) AS bad_date,
       count(*) FILTER (WHERE isnan(arr_delay_new)) AS nan_arr_delay,
       count(*) - any_value(d.n) AS repeated_rows,
       count(*) FILTER (WHERE f.year IS NOT NULL AND origin_airport_id IS NOT NULL AND dest_airport_id IS NOT NULL AND (fl_date = trim(fl_date) AND try_strptime(fl_date, '%m/%d/%Y %I:%M:%S %p') IS NOT NULL)) AS kept
FROM flights f JOIN d ON f.year IS NOT DISTINCT FROM d.year AND f.month IS NOT DISTINCT FROM d.month
GROUP BY f.year, f.month
