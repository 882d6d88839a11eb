-- Year-over-year change of each carrier's mean delay.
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
y AS (
    SELECT op_unique_carrier, year, count(*) AS flight_count,
           CAST(round(CAST(avg(CAST(arr_delay_new AS DOUBLE)) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avg_arr_delay
    FROM clean GROUP BY ALL
)
SELECT y.op_unique_carrier, y.year, y.flight_count, y.avg_arr_delay,
       lag(y.year) OVER w AS prev_year,
       y.avg_arr_delay - lag(y.avg_arr_delay) OVER w AS change,
       c.val AS airline
FROM y LEFT JOIN carrier_lookup c ON y.op_unique_carrier = c.id
WINDOW w AS (PARTITION BY y.op_unique_carrier ORDER BY y.year)
