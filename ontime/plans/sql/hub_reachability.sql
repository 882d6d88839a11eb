-- Fewest legs from the hub airport 12892 per year.
WITH RECURSIVE valid AS (
    SELECT * FROM flights
    WHERE year IS NOT NULL AND origin_airport_id IS NOT NULL AND dest_airport_id IS NOT NULL
      AND fl_date = trim(fl_date) AND try_strptime(fl_date, '%m/%d/%Y %I:%M:%S %p') IS NOT NULL AND cancelled = 0
),
e AS (SELECT DISTINCT year, origin_airport_id AS a, dest_airport_id AS b FROM valid),
seed AS (SELECT DISTINCT year FROM e WHERE a = 12892 OR b = 12892),
bfs(year, node, legs) AS (
    SELECT year, 12892, 0 FROM seed
    UNION
    SELECT e.year, e.b, bfs.legs + 1 FROM bfs JOIN e ON bfs.year = e.year AND bfs.node = e.a
    WHERE bfs.legs < 64
)
SELECT CAST(year AS INTEGER) AS year, CAST(node AS INTEGER) AS airport_id, CAST(min(legs) AS INTEGER) AS legs
FROM bfs GROUP BY 1, 2
