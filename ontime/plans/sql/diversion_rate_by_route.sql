-- Diversion share per airport pair.
WITH valid AS (
    SELECT *, CAST(try_strptime(fl_date, '%m/%d/%Y %I:%M:%S %p') AS DATE) AS flight_date
    FROM flights
    WHERE year IS NOT NULL AND origin_airport_id IS NOT NULL AND dest_airport_id IS NOT NULL
      AND fl_date = trim(fl_date) AND try_strptime(fl_date, '%m/%d/%Y %I:%M:%S %p') IS NOT NULL
),
s AS (
    SELECT origin_airport_id, dest_airport_id, count(*) AS operated,
           count(*) FILTER (WHERE diverted = 1) AS diverted
    FROM valid WHERE cancelled = 0 GROUP BY ALL
)
SELECT s.*, diverted / operated AS divert_rate, o.val AS origin_airport, d.val AS dest_airport
FROM s LEFT JOIN airport_lookup o ON s.origin_airport_id = o.id
LEFT JOIN airport_lookup d ON s.dest_airport_id = d.id
