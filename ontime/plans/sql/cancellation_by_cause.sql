-- Cancellations per year and cause.
WITH valid AS (
    SELECT *, CAST(try_strptime(fl_date, '%m/%d/%Y %I:%M:%S %p') AS DATE) AS flight_date
    FROM flights
    WHERE year IS NOT NULL AND origin_airport_id IS NOT NULL AND dest_airport_id IS NOT NULL
      AND fl_date = trim(fl_date) AND try_strptime(fl_date, '%m/%d/%Y %I:%M:%S %p') IS NOT NULL
),
s AS (SELECT year, cancellation_code, count(*) AS cancellations FROM valid WHERE cancelled = 1 GROUP BY ALL)
SELECT *, cancellations / sum(cancellations) OVER (PARTITION BY year) AS share FROM s
