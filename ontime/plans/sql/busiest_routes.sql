-- Twenty busiest airport pairs.
WITH valid AS (
    SELECT *, CAST(try_strptime(fl_date, '%m/%d/%Y %I:%M:%S %p') AS DATE) AS flight_date
    FROM flights
    WHERE year IS NOT NULL AND origin_airport_id IS NOT NULL AND dest_airport_id IS NOT NULL
      AND fl_date = trim(fl_date) AND try_strptime(fl_date, '%m/%d/%Y %I:%M:%S %p') IS NOT NULL
),
s AS (SELECT origin_airport_id, dest_airport_id, count(*) AS flights FROM valid GROUP BY ALL),
r AS (SELECT *, CAST(rank() OVER (ORDER BY flights DESC) AS INTEGER) AS busy_rank FROM s)
SELECT r.*, o.val AS origin_airport, d.val AS dest_airport
FROM r LEFT JOIN airport_lookup o ON r.origin_airport_id = o.id
LEFT JOIN airport_lookup d ON r.dest_airport_id = d.id
WHERE busy_rank <= 20
