-- Records bound to the flight columns by key name.
WITH parsed AS (
    SELECT source_file, line_no,
           string_split_regex(regexp_replace(replace(line, ',', ''), '^\s+|\s+$', '', 'g'), '\s+') AS tokens
    FROM flight_kv_lines
),
lines AS (
    SELECT source_file, line_no, tokens[1] AS key,
           CASE WHEN upper(tokens[1]) = 'LATE_AIRCRAFT_DELAY' THEN tokens[2]
                WHEN len(tokens) > 1 THEN array_to_string(tokens[2:], ' ') END AS value,
           CAST(upper(tokens[1]) = 'LATE_AIRCRAFT_DELAY' AS INTEGER) AS is_term
    FROM parsed WHERE tokens[1] <> ''
),
numbered AS (
    SELECT *,
           1 + coalesce(sum(is_term) OVER (PARTITION BY source_file ORDER BY line_no
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS record_no,
           sum(is_term) OVER (PARTITION BY source_file) AS file_terms
    FROM lines
),
records AS (
    SELECT source_file, CAST(record_no AS BIGINT) AS record_no,
           min(line_no) AS first_line_no, max(line_no) AS last_line_no,
           CAST(count(*) AS INTEGER) AS field_count,
           list(key ORDER BY line_no) AS keys, list(value ORDER BY line_no) AS vals
    FROM numbered WHERE record_no <= file_terms
    GROUP BY source_file, record_no
)
SELECT source_file, record_no,
       TRY_CAST(nullif(regexp_extract(list_filter(list_zip(keys, vals), lambda p: upper(p[1]) = 'YEAR')[-1][2], '^([+-]?[0-9]+)(\.[0-9]*)?$', 1), '') AS INTEGER) AS year,
       TRY_CAST(nullif(regexp_extract(list_filter(list_zip(keys, vals), lambda p: upper(p[1]) = 'QUARTER')[-1][2], '^([+-]?[0-9]+)(\.[0-9]*)?$', 1), '') AS INTEGER) AS quarter,
       TRY_CAST(nullif(regexp_extract(list_filter(list_zip(keys, vals), lambda p: upper(p[1]) = 'MONTH')[-1][2], '^([+-]?[0-9]+)(\.[0-9]*)?$', 1), '') AS INTEGER) AS month,
       TRY_CAST(nullif(regexp_extract(list_filter(list_zip(keys, vals), lambda p: upper(p[1]) = 'DAY_OF_MONTH')[-1][2], '^([+-]?[0-9]+)(\.[0-9]*)?$', 1), '') AS INTEGER) AS day_of_month,
       TRY_CAST(nullif(regexp_extract(list_filter(list_zip(keys, vals), lambda p: upper(p[1]) = 'DAY_OF_WEEK')[-1][2], '^([+-]?[0-9]+)(\.[0-9]*)?$', 1), '') AS INTEGER) AS day_of_week,
       list_filter(list_zip(keys, vals), lambda p: upper(p[1]) = 'FL_DATE')[-1][2] AS fl_date,
       list_filter(list_zip(keys, vals), lambda p: upper(p[1]) = 'OP_UNIQUE_CARRIER')[-1][2] AS op_unique_carrier,
       list_filter(list_zip(keys, vals), lambda p: upper(p[1]) = 'TAIL_NUM')[-1][2] AS tail_num,
       TRY_CAST(nullif(regexp_extract(list_filter(list_zip(keys, vals), lambda p: upper(p[1]) = 'OP_CARRIER_FL_NUM')[-1][2], '^([+-]?[0-9]+)(\.[0-9]*)?$', 1), '') AS INTEGER) AS op_carrier_fl_num,
       TRY_CAST(nullif(regexp_extract(list_filter(list_zip(keys, vals), lambda p: upper(p[1]) = 'ORIGIN_AIRPORT_ID')[-1][2], '^([+-]?[0-9]+)(\.[0-9]*)?$', 1), '') AS INTEGER) AS origin_airport_id,
       TRY_CAST(nullif(regexp_extract(list_filter(list_zip(keys, vals), lambda p: upper(p[1]) = 'ORIGIN_AIRPORT_SEQ_ID')[-1][2], '^([+-]?[0-9]+)(\.[0-9]*)?$', 1), '') AS INTEGER) AS origin_airport_seq_id,
       TRY_CAST(nullif(regexp_extract(list_filter(list_zip(keys, vals), lambda p: upper(p[1]) = 'ORIGIN_CITY_MARKET_ID')[-1][2], '^([+-]?[0-9]+)(\.[0-9]*)?$', 1), '') AS INTEGER) AS origin_city_market_id,
       list_filter(list_zip(keys, vals), lambda p: upper(p[1]) = 'ORIGIN')[-1][2] AS origin,
       list_filter(list_zip(keys, vals), lambda p: upper(p[1]) = 'ORIGIN_CITY_NAME')[-1][2] AS origin_city_name,
       list_filter(list_zip(keys, vals), lambda p: upper(p[1]) = 'ORIGIN_STATE_NM')[-1][2] AS origin_state_nm,
       TRY_CAST(nullif(regexp_extract(list_filter(list_zip(keys, vals), lambda p: upper(p[1]) = 'DEST_AIRPORT_ID')[-1][2], '^([+-]?[0-9]+)(\.[0-9]*)?$', 1), '') AS INTEGER) AS dest_airport_id,
       TRY_CAST(nullif(regexp_extract(list_filter(list_zip(keys, vals), lambda p: upper(p[1]) = 'DEST_AIRPORT_SEQ_ID')[-1][2], '^([+-]?[0-9]+)(\.[0-9]*)?$', 1), '') AS INTEGER) AS dest_airport_seq_id,
       TRY_CAST(nullif(regexp_extract(list_filter(list_zip(keys, vals), lambda p: upper(p[1]) = 'DEST_CITY_MARKET_ID')[-1][2], '^([+-]?[0-9]+)(\.[0-9]*)?$', 1), '') AS INTEGER) AS dest_city_market_id,
       list_filter(list_zip(keys, vals), lambda p: upper(p[1]) = 'DEST')[-1][2] AS dest,
       list_filter(list_zip(keys, vals), lambda p: upper(p[1]) = 'DEST_CITY_NAME')[-1][2] AS dest_city_name,
       list_filter(list_zip(keys, vals), lambda p: upper(p[1]) = 'DEST_STATE_NM')[-1][2] AS dest_state_nm,
       TRY_CAST(list_filter(list_zip(keys, vals), lambda p: upper(p[1]) = 'DEP_DELAY')[-1][2] AS FLOAT) AS dep_delay,
       TRY_CAST(list_filter(list_zip(keys, vals), lambda p: upper(p[1]) = 'DEP_DELAY_NEW')[-1][2] AS FLOAT) AS dep_delay_new,
       TRY_CAST(list_filter(list_zip(keys, vals), lambda p: upper(p[1]) = 'DEP_DEL15')[-1][2] AS FLOAT) AS dep_del15,
       TRY_CAST(list_filter(list_zip(keys, vals), lambda p: upper(p[1]) = 'ARR_DELAY')[-1][2] AS FLOAT) AS arr_delay,
       TRY_CAST(list_filter(list_zip(keys, vals), lambda p: upper(p[1]) = 'ARR_DELAY_NEW')[-1][2] AS FLOAT) AS arr_delay_new,
       TRY_CAST(list_filter(list_zip(keys, vals), lambda p: upper(p[1]) = 'ARR_DEL15')[-1][2] AS FLOAT) AS arr_del15,
       TRY_CAST(list_filter(list_zip(keys, vals), lambda p: upper(p[1]) = 'CANCELLED')[-1][2] AS FLOAT) AS cancelled,
       list_filter(list_zip(keys, vals), lambda p: upper(p[1]) = 'CANCELLATION_CODE')[-1][2] AS cancellation_code,
       TRY_CAST(list_filter(list_zip(keys, vals), lambda p: upper(p[1]) = 'DIVERTED')[-1][2] AS FLOAT) AS diverted,
       TRY_CAST(list_filter(list_zip(keys, vals), lambda p: upper(p[1]) = 'AIR_TIME')[-1][2] AS FLOAT) AS air_time,
       TRY_CAST(list_filter(list_zip(keys, vals), lambda p: upper(p[1]) = 'DISTANCE')[-1][2] AS FLOAT) AS distance,
       TRY_CAST(list_filter(list_zip(keys, vals), lambda p: upper(p[1]) = 'DISTANCE_GROUP')[-1][2] AS FLOAT) AS distance_group,
       TRY_CAST(list_filter(list_zip(keys, vals), lambda p: upper(p[1]) = 'CARRIER_DELAY')[-1][2] AS FLOAT) AS carrier_delay,
       TRY_CAST(list_filter(list_zip(keys, vals), lambda p: upper(p[1]) = 'WEATHER_DELAY')[-1][2] AS FLOAT) AS weather_delay,
       TRY_CAST(list_filter(list_zip(keys, vals), lambda p: upper(p[1]) = 'NAS_DELAY')[-1][2] AS FLOAT) AS nas_delay,
       TRY_CAST(list_filter(list_zip(keys, vals), lambda p: upper(p[1]) = 'SECURITY_DELAY')[-1][2] AS FLOAT) AS security_delay,
       TRY_CAST(list_filter(list_zip(keys, vals), lambda p: upper(p[1]) = 'LATE_AIRCRAFT_DELAY')[-1][2] AS FLOAT) AS late_aircraft_delay
FROM records
