-- Twelve-month rolling mean delay per carrier.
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
m AS (
    SELECT op_unique_carrier, year, month, year * 12 + month - 1 AS mi,
           count(*) AS n, sum(CAST(arr_delay_new AS DOUBLE)) AS s
    FROM clean WHERE month IS NOT NULL AND op_unique_carrier IS NOT NULL GROUP BY ALL
)
SELECT a.op_unique_carrier, a.year, a.month, sum(b.n) AS window_flights,
       CAST(round(CAST(sum(b.s) / sum(b.n) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS rolling_avg_arr_delay,
       any_value(c.val) AS airline
FROM m a JOIN m b ON a.op_unique_carrier = b.op_unique_carrier AND b.mi BETWEEN a.mi - 11 AND a.mi
LEFT JOIN carrier_lookup c ON a.op_unique_carrier = c.id
GROUP BY a.op_unique_carrier, a.year, a.month
