-- Airports grouped into networks linked by operated flights.
WITH RECURSIVE valid AS (
    SELECT * FROM flights
    WHERE year IS NOT NULL AND origin_airport_id IS NOT NULL AND dest_airport_id IS NOT NULL
      AND fl_date = trim(fl_date) AND try_strptime(fl_date, '%m/%d/%Y %I:%M:%S %p') IS NOT NULL AND cancelled = 0
),
e AS (
    SELECT DISTINCT origin_airport_id AS a, dest_airport_id AS b FROM valid
    UNION
    SELECT DISTINCT dest_airport_id, origin_airport_id FROM valid
),
reach(n, m) AS (
    SELECT DISTINCT a, a FROM e
    UNION
    SELECT r.n, e.b FROM reach r JOIN e ON r.m = e.a
),
comp AS (SELECT n AS airport_id, min(m) AS component_id FROM reach GROUP BY n)
SELECT airport_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size FROM comp
