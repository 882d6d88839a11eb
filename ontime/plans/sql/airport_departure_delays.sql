-- Departure punctuality per origin and month.
WITH valid AS (
    SELECT *, CAST(try_strptime(fl_date, '%m/%d/%Y %I:%M:%S %p') AS DATE) AS flight_date
    FROM flights
    WHERE year IS NOT NULL AND origin_airport_id IS NOT NULL AND dest_airport_id IS NOT NULL
      AND fl_date = trim(fl_date) AND try_strptime(fl_date, '%m/%d/%Y %I:%M:%S %p') IS NOT NULL
),
s AS (
    SELECT origin_airport_id, year, month, count(*) AS departures,
           avg(CAST(dep_delay_new AS DOUBLE)) AS avg_dep_delay,
           avg(CASE WHEN dep_delay_new >= 15 THEN 1.0 ELSE 0.0 END) AS late_share
    FROM valid WHERE cancelled = 0 AND dep_delay_new IS NOT NULL AND NOT isnan(dep_delay_new) GROUP BY ALL
)
SELECT s.*, a.val AS airport FROM s LEFT JOIN airport_lookup a ON s.origin_airport_id = a.id
