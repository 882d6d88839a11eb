-- Delay minutes by cause per carrier and month.
WITH valid AS (
    SELECT *, CAST(try_strptime(fl_date, '%m/%d/%Y %I:%M:%S %p') AS DATE) AS flight_date
    FROM flights
    WHERE year IS NOT NULL AND origin_airport_id IS NOT NULL AND dest_airport_id IS NOT NULL
      AND fl_date = trim(fl_date) AND try_strptime(fl_date, '%m/%d/%Y %I:%M:%S %p') IS NOT NULL
),
s AS (
    SELECT year, month, op_unique_carrier,
           count(*) FILTER (WHERE carrier_delay IS NOT NULL OR weather_delay IS NOT NULL OR nas_delay IS NOT NULL
                            OR security_delay IS NOT NULL OR late_aircraft_delay IS NOT NULL) AS delayed_flights,
           coalesce(sum(CAST(carrier_delay AS DOUBLE)), 0) AS carrier_min,
           coalesce(sum(CAST(weather_delay AS DOUBLE)), 0) AS weather_min,
           coalesce(sum(CAST(nas_delay AS DOUBLE)), 0) AS nas_min,
           coalesce(sum(CAST(security_delay AS DOUBLE)), 0) AS security_min,
           coalesce(sum(CAST(late_aircraft_delay AS DOUBLE)), 0) AS late_aircraft_min
    FROM valid GROUP BY ALL
)
SELECT s.*, carrier_min + weather_min + nas_min + security_min + late_aircraft_min AS total_min, c.val AS airline
FROM s LEFT JOIN carrier_lookup c ON s.op_unique_carrier = c.id
