-- Cancellation and diversion rates per carrier and month.
WITH valid AS (
    SELECT *, CAST(try_strptime(fl_date, '%m/%d/%Y %I:%M:%S %p') AS DATE) AS flight_date
    FROM flights
    WHERE year IS NOT NULL AND origin_airport_id IS NOT NULL AND dest_airport_id IS NOT NULL
      AND fl_date = trim(fl_date) AND try_strptime(fl_date, '%m/%d/%Y %I:%M:%S %p') IS NOT NULL
),
s AS (
    SELECT year, month, op_unique_carrier, count(*) AS scheduled,
           count(*) FILTER (WHERE cancelled = 1) AS cancelled,
           count(*) FILTER (WHERE diverted = 1) AS diverted
    FROM valid GROUP BY ALL
)
SELECT s.*, cancelled / scheduled AS cancel_rate, diverted / scheduled AS divert_rate, c.val AS airline
FROM s LEFT JOIN carrier_lookup c ON s.op_unique_carrier = c.id
