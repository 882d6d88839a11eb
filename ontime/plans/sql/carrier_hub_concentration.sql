-- Busiest origin per carrier and year.
WITH valid AS (
    SELECT *, CAST(try_strptime(fl_date, '%m/%d/%Y %I:%M:%S %p') AS DATE) AS flight_date
    FROM flights
    WHERE year IS NOT NULL AND origin_airport_id IS NOT NULL AND dest_airport_id IS NOT NULL
      AND fl_date = trim(fl_date) AND try_strptime(fl_date, '%m/%d/%Y %I:%M:%S %p') IS NOT NULL
),
o AS (
    SELECT op_unique_carrier, year, origin_airport_id, count(*) AS n
    FROM valid WHERE op_unique_carrier IS NOT NULL GROUP BY ALL
),
h AS (
    SELECT op_unique_carrier, year, sum(n) AS departures,
           first(origin_airport_id ORDER BY n DESC, origin_airport_id ASC) AS hub_airport_id,
           max(n) AS hub_departures
    FROM o GROUP BY ALL
)
SELECT h.*, hub_departures / departures AS hub_share, a.val AS hub_airport
FROM h LEFT JOIN airport_lookup a ON h.hub_airport_id = a.id
