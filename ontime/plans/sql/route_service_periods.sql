-- Unbroken runs of months in which a carrier served a route.
WITH served AS (
    SELECT op_unique_carrier, origin_airport_id, dest_airport_id, count(*) AS flights,
           date_trunc('month', try_strptime(fl_date, '%m/%d/%Y %I:%M:%S %p'))::DATE AS month
    FROM flights
    WHERE year IS NOT NULL AND origin_airport_id IS NOT NULL AND dest_airport_id IS NOT NULL AND op_unique_carrier IS NOT NULL
      AND fl_date = trim(fl_date) AND try_strptime(fl_date, '%m/%d/%Y %I:%M:%S %p') IS NOT NULL AND cancelled = 0
    GROUP BY ALL
),
marked AS (
    SELECT *, lag(month) OVER route IS DISTINCT FROM (month - INTERVAL 1 MONTH)::DATE AS opens
    FROM served
    WINDOW route AS (PARTITION BY op_unique_carrier, origin_airport_id, dest_airport_id ORDER BY month)
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY op_unique_carrier, origin_airport_id, dest_airport_id ORDER BY month) AS period FROM marked
),
periods AS (
    SELECT op_unique_carrier, origin_airport_id, dest_airport_id, period, min(month) AS first_month, max(month) AS last_month, sum(flights) AS flights
    FROM numbered GROUP BY ALL
)
SELECT op_unique_carrier, origin_airport_id, dest_airport_id, first_month, last_month, flights,
       datediff('month', lag(last_month) OVER (PARTITION BY op_unique_carrier, origin_airport_id, dest_airport_id ORDER BY period), first_month) - 1 AS months_suspended,
       last_month = (SELECT max(month) FROM served) AS ongoing
FROM periods
