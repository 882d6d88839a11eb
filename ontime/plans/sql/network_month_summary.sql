-- Network-wide monthly volume and punctuality figures.
WITH valid AS (
    SELECT * FROM flights
    WHERE year IS NOT NULL AND origin_airport_id IS NOT NULL AND dest_airport_id IS NOT NULL
      AND fl_date = trim(fl_date) AND try_strptime(fl_date, '%m/%d/%Y %I:%M:%S %p') IS NOT NULL
),
s AS (
    SELECT year, month, count(*) AS flights,
           count(DISTINCT op_unique_carrier) AS carriers,
           count(DISTINCT (origin_airport_id, dest_airport_id)) AS routes,
           count(*) FILTER (WHERE cancelled = 1) / count(*) AS cancel_rate,
           count(*) FILTER (WHERE diverted = 1) / count(*) AS divert_rate,
           count(*) FILTER (WHERE cancelled = 0 AND diverted = 0 AND arr_delay_new IS NOT NULL AND NOT isnan(arr_delay_new) AND arr_delay_new >= 15)
             / nullif(count(*) FILTER (WHERE cancelled = 0 AND diverted = 0 AND arr_delay_new IS NOT NULL AND NOT isnan(arr_delay_new)), 0) AS late_share
    FROM valid GROUP BY ALL
),
a AS (
    SELECT year, month, count(DISTINCT airport_id) AS airports FROM (
        SELECT year, month, origin_airport_id AS airport_id FROM valid
        UNION ALL SELECT year, month, dest_airport_id FROM valid) GROUP BY ALL
)
SELECT s.year, s.month, flights, carriers, routes, airports, cancel_rate, divert_rate, late_share
FROM s LEFT JOIN a ON s.year IS NOT DISTINCT FROM a.year AND s.month IS NOT DISTINCT FROM a.month
