-- Report statistics per carrier and month.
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
),
stats AS (
    SELECT year, month, op_unique_carrier,
           CAST(round(CAST(max(CAST(arr_delay_new AS DOUBLE)) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS max_arr_delay,
           first(fl_date ORDER BY arr_delay_new DESC, fl_date ASC) AS max_arr_delay_fl_date,
           CAST(round(CAST(avg(CAST(arr_delay_new AS DOUBLE)) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avg_arr_delay,
           CAST(round(CAST(quantile_disc(CAST(arr_delay_new AS DOUBLE), 0.5) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS med_arr_delay,
           CAST(round(CAST(avg(CAST(dep_delay_new AS DOUBLE) - CAST(arr_delay_new AS DOUBLE)) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avg_time_recovered,
           sum(CAST(diverted AS DOUBLE)) AS nr_diverted,
           CAST(round(CAST(avg(CAST(air_time AS DOUBLE)) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avg_airtime,
           count(*) AS flight_count,
           sum(CAST(cancelled AS DOUBLE)) AS nr_cancelled
    FROM clean GROUP BY ALL
)
SELECT s.*, c.val AS airline FROM stats s LEFT JOIN carrier_lookup c ON s.op_unique_carrier = c.id
