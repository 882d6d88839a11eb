-- Months of the later batch that the store already holds.
WITH u AS (SELECT year, month, count(*) AS update_rows FROM (SELECT * FROM flight_updates
    WHERE year IS NOT NULL AND origin_airport_id IS NOT NULL AND dest_airport_id IS NOT NULL
      AND fl_date = trim(fl_date) AND try_strptime(fl_date, '%m/%d/%Y %I:%M:%S %p') IS NOT NULL) GROUP BY ALL),
s AS (SELECT year, month, count(*) AS stored_rows FROM (SELECT * FROM flights
    WHERE year IS NOT NULL AND origin_airport_id IS NOT NULL AND dest_airport_id IS NOT NULL
      AND fl_date = trim(fl_date) AND try_strptime(fl_date, '%m/%d/%Y %I:%M:%S %p') IS NOT NULL) GROUP BY ALL)
SELECT u.year, u.month, u.update_rows, coalesce(s.stored_rows, 0) AS stored_rows, coalesce(s.stored_rows, 0) > 0 AS late
FROM u LEFT JOIN s ON u.year IS NOT DISTINCT FROM s.year AND u.month IS NOT DISTINCT FROM s.month
