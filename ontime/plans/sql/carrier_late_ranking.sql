-- Carriers ranked per year by late share.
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
    SELECT year, op_unique_carrier, count(*) AS flights,
           count(*) FILTER (WHERE arr_delay_new >= 15) AS late_flights,
           count(*) FILTER (WHERE arr_delay_new >= 15) / count(*) AS late_share
    FROM completed WHERE op_unique_carrier IS NOT NULL GROUP BY ALL
)
SELECT s.*, CAST(rank() OVER (PARTITION BY year ORDER BY late_share DESC) AS INTEGER) AS late_rank, c.val AS airline
FROM s LEFT JOIN carrier_lookup c ON s.op_unique_carrier = c.id
