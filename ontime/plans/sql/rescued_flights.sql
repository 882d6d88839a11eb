-- Rows that cleaning drops and that can be rebuilt from their other columns.
WITH parsed AS (
    SELECT *, CASE WHEN fl_date = trim(fl_date) THEN CAST(try_strptime(fl_date, '%m/%d/%Y %I:%M:%S %p') AS DATE) END AS d,
           try_cast(printf('%04d-%02d-%02d', year, month, day_of_month) AS DATE) AS calendar
    FROM flights
),
rebuilt AS (
    SELECT coalesce(year, CAST(year(d) AS INT)) AS new_year, coalesce(d, calendar) AS new_date,
           coalesce(origin_airport_id, origin_airport_seq_id // 100) AS new_origin,
           coalesce(dest_airport_id, dest_airport_seq_id // 100) AS new_dest, *
    FROM parsed
    WHERE year IS NULL OR d IS NULL OR origin_airport_id IS NULL OR dest_airport_id IS NULL
)
SELECT new_year AS year, month, new_date AS fl_date, op_unique_carrier, new_origin AS origin_airport_id, new_dest AS dest_airport_id,
       dep_delay_new, CAST(CASE WHEN arr_delay_new IS NULL OR isnan(arr_delay_new) THEN 0 ELSE arr_delay_new END AS FLOAT) AS arr_delay_new,
       cancelled, diverted, air_time,
       list_filter([CASE WHEN year IS NULL THEN 'year' END, CASE WHEN d IS NULL THEN 'fl_date' END,
                    CASE WHEN origin_airport_id IS NULL THEN 'origin_airport_id' END,
                    CASE WHEN dest_airport_id IS NULL THEN 'dest_airport_id' END], lambda x: x IS NOT NULL) AS repaired
FROM rebuilt
WHERE new_year IS NOT NULL AND new_date IS NOT NULL AND new_origin IS NOT NULL AND new_dest IS NOT NULL
