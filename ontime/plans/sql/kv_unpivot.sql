-- One key/value pair per flight cell.
SELECT year, month, CAST(c.field_no AS INTEGER) AS field_no, c.key, c.value
FROM flights, LATERAL (VALUES
    (1, 'YEAR', CAST(year AS VARCHAR)),
    (2, 'QUARTER', CAST(quarter AS VARCHAR)),
    (3, 'MONTH', CAST(month AS VARCHAR)),
    (4, 'DAY_OF_MONTH', CAST(day_of_month AS VARCHAR)),
    (5, 'DAY_OF_WEEK', CAST(day_of_week AS VARCHAR)),
    (6, 'FL_DATE', CAST(fl_date AS VARCHAR)),
    (7, 'OP_UNIQUE_CARRIER', CAST(op_unique_carrier AS VARCHAR)),
    (8, 'TAIL_NUM', CAST(tail_num AS VARCHAR)),
    (9, 'OP_CARRIER_FL_NUM', CAST(op_carrier_fl_num AS VARCHAR)),
    (10, 'ORIGIN_AIRPORT_ID', CAST(origin_airport_id AS VARCHAR)),
    (11, 'ORIGIN_AIRPORT_SEQ_ID', CAST(origin_airport_seq_id AS VARCHAR)),
    (12, 'ORIGIN_CITY_MARKET_ID', CAST(origin_city_market_id AS VARCHAR)),
    (13, 'ORIGIN', CAST(origin AS VARCHAR)),
    (14, 'ORIGIN_CITY_NAME', CAST(origin_city_name AS VARCHAR)),
    (15, 'ORIGIN_STATE_NM', CAST(origin_state_nm AS VARCHAR)),
    (16, 'DEST_AIRPORT_ID', CAST(dest_airport_id AS VARCHAR)),
    (17, 'DEST_AIRPORT_SEQ_ID', CAST(dest_airport_seq_id AS VARCHAR)),
    (18, 'DEST_CITY_MARKET_ID', CAST(dest_city_market_id AS VARCHAR)),
    (19, 'DEST', CAST(dest AS VARCHAR)),
    (20, 'DEST_CITY_NAME', CAST(dest_city_name AS VARCHAR)),
    (21, 'DEST_STATE_NM', CAST(dest_state_nm AS VARCHAR)),
    (22, 'DEP_DELAY', CASE WHEN isnan(dep_delay) THEN 'NaN' ELSE printf('%.2f', dep_delay) END),
    (23, 'DEP_DELAY_NEW', CASE WHEN isnan(dep_delay_new) THEN 'NaN' ELSE printf('%.2f', dep_delay_new) END),
    (24, 'DEP_DEL15', CASE WHEN isnan(dep_del15) THEN 'NaN' ELSE printf('%.2f', dep_del15) END),
    (25, 'ARR_DELAY', CASE WHEN isnan(arr_delay) THEN 'NaN' ELSE printf('%.2f', arr_delay) END),
    (26, 'ARR_DELAY_NEW', CASE WHEN isnan(arr_delay_new) THEN 'NaN' ELSE printf('%.2f', arr_delay_new) END),
    (27, 'ARR_DEL15', CASE WHEN isnan(arr_del15) THEN 'NaN' ELSE printf('%.2f', arr_del15) END),
    (28, 'CANCELLED', CASE WHEN isnan(cancelled) THEN 'NaN' ELSE printf('%.2f', cancelled) END),
    (29, 'CANCELLATION_CODE', CAST(cancellation_code AS VARCHAR)),
    (30, 'DIVERTED', CASE WHEN isnan(diverted) THEN 'NaN' ELSE printf('%.2f', diverted) END),
    (31, 'AIR_TIME', CASE WHEN isnan(air_time) THEN 'NaN' ELSE printf('%.2f', air_time) END),
    (32, 'DISTANCE', CASE WHEN isnan(distance) THEN 'NaN' ELSE printf('%.2f', distance) END),
    (33, 'DISTANCE_GROUP', CASE WHEN isnan(distance_group) THEN 'NaN' ELSE printf('%.2f', distance_group) END),
    (34, 'CARRIER_DELAY', CASE WHEN isnan(carrier_delay) THEN 'NaN' ELSE printf('%.2f', carrier_delay) END),
    (35, 'WEATHER_DELAY', CASE WHEN isnan(weather_delay) THEN 'NaN' ELSE printf('%.2f', weather_delay) END),
    (36, 'NAS_DELAY', CASE WHEN isnan(nas_delay) THEN 'NaN' ELSE printf('%.2f', nas_delay) END),
    (37, 'SECURITY_DELAY', CASE WHEN isnan(security_delay) THEN 'NaN' ELSE printf('%.2f', security_delay) END),
    (38, 'LATE_AIRCRAFT_DELAY', CASE WHEN isnan(late_aircraft_delay) THEN 'NaN' ELSE printf('%.2f', late_aircraft_delay) END)
) AS c(field_no, key, value)
