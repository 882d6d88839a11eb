-- Report rows with more than 100 flights.
WITH report AS (
WITH clean AS (
    SELECT year, month,
           CAST(try_strptime(fl_date, '%m/%d/%Y %I:%M:%S %p') AS DATE) AS fl_date,
           op_unique_carrier, origin_airport_id, dest_airport_id,
           CAST(dep_delay_new AS DOUBLE) AS dep,
           CASE WHEN arr_delay_new IS NULL OR isnan(arr_delay_new) THEN 0.0
                ELSE CAST(arr_delay_new AS DOUBLE) END AS arr,
           CAST(diverted AS DOUBLE) AS diverted,
           CAST(cancelled AS DOUBLE) AS cancelled,
           CAST(air_time AS DOUBLE) AS air_time
    FROM flights
    WHERE year IS NOT NULL AND origin_airport_id IS NOT NULL AND dest_airport_id IS NOT NULL
      AND fl_date = trim(fl_date)
      AND try_strptime(fl_date, '%m/%d/%Y %I:%M:%S %p') IS NOT NULL
),
stats AS (
    SELECT year, month, op_unique_carrier, origin_airport_id, dest_airport_id,
           CAST(round(CAST(max(arr) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS max_arr_delay,
           first(fl_date ORDER BY arr DESC, fl_date ASC) AS max_arr_delay_fl_date,
           CAST(round(CAST(avg(arr) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avg_arr_delay,
           CAST(round(CAST(quantile_disc(arr, 0.5) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS med_arr_delay,
           CAST(round(CAST(avg(dep - arr) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avg_time_recovered,
           sum(diverted) AS nr_diverted,
           CAST(round(CAST(avg(air_time) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avg_airtime,
           count(*) AS flight_count,
           sum(cancelled) AS nr_cancelled
    FROM clean
    GROUP BY ALL
)
SELECT s.*, c.val AS airline, o.val AS origin_airport, d.val AS dest_airport
FROM stats s
LEFT JOIN carrier_lookup c ON s.op_unique_carrier = c.id
LEFT JOIN airport_lookup o ON s.origin_airport_id = o.id
LEFT JOIN airport_lookup d ON s.dest_airport_id = d.id
)
SELECT * FROM report WHERE flight_count > 100
