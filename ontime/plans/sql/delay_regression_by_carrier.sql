-- Per-carrier line of arrival on departure delay.
WITH valid AS (
    SELECT *, CAST(try_strptime(fl_date, '%m/%d/%Y %I:%M:%S %p') AS DATE) AS flight_date
    FROM flights
    WHERE year IS NOT NULL AND origin_airport_id IS NOT NULL AND dest_airport_id IS NOT NULL
      AND fl_date = trim(fl_date) AND try_strptime(fl_date, '%m/%d/%Y %I:%M:%S %p') IS NOT NULL
),
d AS (
    SELECT op_unique_carrier, CAST(dep_delay AS DOUBLE) AS x, CAST(arr_delay AS DOUBLE) AS y FROM valid
    WHERE cancelled = 0 AND diverted = 0 AND op_unique_carrier IS NOT NULL
      AND dep_delay IS NOT NULL AND NOT isnan(dep_delay) AND arr_delay IS NOT NULL AND NOT isnan(arr_delay)
),
m AS (
    SELECT op_unique_carrier, count(*) AS n, covar_pop(x, y) AS sxy, var_pop(x) AS sxx, var_pop(y) AS syy,
           avg(x) AS mx, avg(y) AS my
    FROM d GROUP BY ALL
)
SELECT m.op_unique_carrier, n,
       CASE WHEN sxx > 0 THEN sxy / sxx END AS slope,
       my - CASE WHEN sxx > 0 THEN sxy / sxx END * mx AS intercept,
       CASE WHEN sxx > 0 AND syy > 0 THEN sxy * sxy / (sxx * syy) END AS r2,
       c.val AS airline
FROM m LEFT JOIN carrier_lookup c ON m.op_unique_carrier = c.id
