-- Codes and ids missing from the lookups.
WITH valid AS (
    SELECT *, CAST(try_strptime(fl_date, '%m/%d/%Y %I:%M:%S %p') AS DATE) AS flight_date
    FROM flights
    WHERE year IS NOT NULL AND origin_airport_id IS NOT NULL AND dest_airport_id IS NOT NULL
      AND fl_date = trim(fl_date) AND try_strptime(fl_date, '%m/%d/%Y %I:%M:%S %p') IS NOT NULL
)
SELECT 'carrier' AS kind, op_unique_carrier AS id, count(*) AS flights
FROM valid WHERE op_unique_carrier IS NOT NULL
  AND op_unique_carrier NOT IN (SELECT id FROM carrier_lookup)
GROUP BY 2
UNION ALL
SELECT 'airport', CAST(airport_id AS VARCHAR), count(*)
FROM (SELECT origin_airport_id AS airport_id FROM valid
      UNION ALL
      SELECT dest_airport_id FROM valid WHERE dest_airport_id <> origin_airport_id)
WHERE airport_id NOT IN (SELECT id FROM airport_lookup)
GROUP BY 2
