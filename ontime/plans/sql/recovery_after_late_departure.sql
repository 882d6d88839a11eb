-- Recovery after late departures per carrier and year.
WITH valid AS (
    SELECT *, CAST(try_strptime(fl_date, '%m/%d/%Y %I:%M:%S %p') AS DATE) AS flight_date
    FROM flights
    WHERE year IS NOT NULL AND origin_airport_id IS NOT NULL AND dest_airport_id IS NOT NULL
      AND fl_date = trim(fl_date) AND try_strptime(fl_date, '%m/%d/%Y %I:%M:%S %p') IS NOT NULL
),
completed AS (
    SELECT * FROM valid
    WHERE cancelled = 0 AND diverted = 0 AND arr_delay_new IS NOT NULL AND NOT isnan(arr_delay_new)
),
s AS (
    SELECT op_unique_carrier, year, count(*) AS late_departures,
           avg(CAST(dep_delay_new AS DOUBLE) - CAST(arr_delay_new AS DOUBLE)) AS avg_recovered,
           avg(CASE WHEN arr_delay_new < 15 THEN 1.0 ELSE 0.0 END) AS recovered_share
    FROM completed WHERE dep_delay_new >= 15 GROUP BY ALL
)
SELECT s.*, c.val AS airline FROM s LEFT JOIN carrier_lookup c ON s.op_unique_carrier = c.id
