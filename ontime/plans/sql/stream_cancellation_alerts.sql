-- Carrier-days with at least 5% of 20 or more scheduled flights cancelled.
WITH v AS (
    SELECT op_unique_carrier, CAST(try_strptime(fl_date, '%m/%d/%Y %I:%M:%S %p') AS DATE) AS fl_date, cancelled FROM flights
    WHERE year IS NOT NULL AND origin_airport_id IS NOT NULL AND dest_airport_id IS NOT NULL
      AND fl_date = trim(fl_date) AND try_strptime(fl_date, '%m/%d/%Y %I:%M:%S %p') IS NOT NULL AND op_unique_carrier IS NOT NULL
),
c AS (
    SELECT op_unique_carrier, fl_date, count(*) AS scheduled, count(*) FILTER (WHERE cancelled = 1) AS cancelled
    FROM v GROUP BY ALL
)
SELECT c.*, cancelled / scheduled AS cancel_rate, l.val AS airline
FROM c LEFT JOIN carrier_lookup l ON c.op_unique_carrier = l.id
WHERE scheduled >= 20 AND cancelled / scheduled >= 0.05
