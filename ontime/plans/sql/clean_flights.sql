-- Cleaned flight rows.
WITH valid AS (
    SELECT *, CAST(try_strptime(fl_date, '%m/%d/%Y %I:%M:%S %p') AS DATE) AS flight_date
    FROM flights
    WHERE year IS NOT NULL AND origin_airport_id IS NOT NULL AND dest_airport_id IS NOT NULL
      AND fl_date = trim(fl_date) AND try_strptime(fl_date, '%m/%d/%Y %I:%M:%S %p') IS NOT NULL
),
clean AS (
    SELECT year, month, flight_date AS fl_date, op_unique_carrier, origin_airport_id, dest_airport_id,
           dep_delay_new,
           CAST(CASE WHEN arr_delay_new IS NULL OR isnan(arr_delay_new) THEN 0 ELSE arr_delay_new END AS FLOAT) AS arr_delay_new,
           cancelled, diverted, air_time
    FROM valid
)
SELECT * FROM clean
