-- Records bound to the flight columns by position.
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
       TRY_CAST(nullif(regexp_extract(vals[1], '^([+-]?[0-9]+)(\.[0-9]*)?$', 1), '') AS INTEGER) AS year,
       TRY_CAST(nullif(regexp_extract(vals[2], '^([+-]?[0-9]+)(\.[0-9]*)?$', 1), '') AS INTEGER) AS quarter,
       TRY_CAST(nullif(regexp_extract(vals[3], '^([+-]?[0-9]+)(\.[0-9]*)?$', 1), '') AS INTEGER) AS month,
       TRY_CAST(nullif(regexp_extract(vals[4], '^([+-]?[0-9]+)(\.[0-9]*)?$', 1), '') AS INTEGER) AS day_of_month,
       TRY_CAST(nullif(regexp_extract(vals[5], '^([+-]?[0-9]+)(\.[0-9]*)?$', 1), '') AS INTEGER) AS day_of_week,
       vals[6] AS fl_date,
       vals[7] AS op_unique_carrier,
       vals[8] AS tail_num,
       TRY_CAST(nullif(regexp_extract(vals[9], '^([+-]?[0-9]+)(\.[0-9]*)?$', 1), '') AS INTEGER) AS op_carrier_fl_num,
       TRY_CAST(nullif(regexp_extract(vals[10], '^([+-]?[0-9]+)(\.[0-9]*)?$', 1), '') AS INTEGER) AS origin_airport_id,
       TRY_CAST(nullif(regexp_extract(vals[11], '^([+-]?[0-9]+)(\.[0-9]*)?$', 1), '') AS INTEGER) AS origin_airport_seq_id,
       TRY_CAST(nullif(regexp_extract(vals[12], '^([+-]?[0-9]+)(\.[0-9]*)?$', 1), '') AS INTEGER) AS origin_city_market_id,
       vals[13] AS origin,
       vals[14] AS origin_city_name,
       vals[15] AS origin_state_nm,
       TRY_CAST(nullif(regexp_extract(vals[16], '^([+-]?[0-9]+)(\.[0-9]*)?$', 1), '') AS INTEGER) AS dest_airport_id,
       TRY_CAST(nullif(regexp_extract(vals[17], '^([+-]?[0-9]+)(\.[0-9]*)?$', 1), '') AS INTEGER) AS dest_airport_seq_id,
       TRY_CAST(nullif(regexp_extract(vals[18], '^([+-]?[0-9]+)(\.[0-9]*)?$', 1), '') AS INTEGER) AS dest_city_market_id,
       vals[19] AS dest,
       vals[20] AS dest_city_name,
       vals[21] AS dest_state_nm,
       TRY_CAST(vals[22] AS FLOAT) AS dep_delay,
       TRY_CAST(vals[23] AS FLOAT) AS dep_delay_new,
       TRY_CAST(vals[24] AS FLOAT) AS dep_del15,
       TRY_CAST(vals[25] AS FLOAT) AS arr_delay,
       TRY_CAST(vals[26] AS FLOAT) AS arr_delay_new,
       TRY_CAST(vals[27] AS FLOAT) AS arr_del15,
       TRY_CAST(vals[28] AS FLOAT) AS cancelled,
       vals[29] AS cancellation_code,
       TRY_CAST(vals[30] AS FLOAT) AS diverted,
       TRY_CAST(vals[31] AS FLOAT) AS air_time,
       TRY_CAST(vals[32] AS FLOAT) AS distance,
       TRY_CAST(vals[33] AS FLOAT) AS distance_group,
       TRY_CAST(vals[34] AS FLOAT) AS carrier_delay,
       TRY_CAST(vals[35] AS FLOAT) AS weather_delay,
       TRY_CAST(vals[36] AS FLOAT) AS nas_delay,
       TRY_CAST(vals[37] AS FLOAT) AS security_delay,
       TRY_CAST(vals[38] AS FLOAT) AS late_aircraft_delay
FROM records
