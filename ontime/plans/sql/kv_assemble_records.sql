-- Key/value lines folded into records.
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
SELECT * FROM records
