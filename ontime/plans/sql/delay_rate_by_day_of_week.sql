-- Late share per weekday.
WITH valid AS (
    SELECT *, CAST(try_strptime(fl_date, '%m/%d/%Y %I:%M:%S %p') AS DATE) AS flight_date
    FROM flights
    WHERE year IS NOT NULL AND origin_airport_id IS NOT NULL AND dest_airport_id IS NOT NULL
      AND fl_date = trim(fl_date) AND try_strptime(fl_date, '%m/%d/%Y %I:%M:%S %p') IS NOT NULL
),
completed AS (
    SELECT * FROM valid
    WHERE cancelled = 0 AND diverted = 0 AND arr_delay_new IS NOT NULL AND NOT isnan(arr_delay_new)
)
SELECT CAST(isodow(flight_date) AS INTEGER) AS day_of_week, count(*) AS flights,
       count(*) FILTER (WHERE arr_delay_new >= 15) AS late_flights,
       count(*) FILTER (WHERE arr_delay_new >= 15) / count(*) AS late_share,
       avg(CAST(arr_delay_new AS DOUBLE)) AS avg_arr_delay
FROM completed GROUP BY 1
