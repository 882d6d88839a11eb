-- Use of each aircraft per month.
WITH valid AS (
    SELECT *, CAST(try_strptime(fl_date, '%m/%d/%Y %I:%M:%S %p') AS DATE) AS flight_date
    FROM flights
    WHERE year IS NOT NULL AND origin_airport_id IS NOT NULL AND dest_airport_id IS NOT NULL
      AND fl_date = trim(fl_date) AND try_strptime(fl_date, '%m/%d/%Y %I:%M:%S %p') IS NOT NULL
)
SELECT tail_num, year, month, count(*) AS flights,
       sum(CAST(distance AS DOUBLE)) AS total_distance,
       sum(CAST(air_time AS DOUBLE)) AS total_air_time,
       count(DISTINCT op_unique_carrier) AS carriers,
       count(DISTINCT flight_date) AS active_days
FROM valid WHERE cancelled = 0 AND tail_num IS NOT NULL GROUP BY ALL
