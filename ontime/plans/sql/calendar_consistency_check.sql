-- Stored calendar columns against the parsed flight date.
WITH f AS (SELECT *, CAST(try_strptime(fl_date, '%m/%d/%Y %I:%M:%S %p') AS DATE) AS d FROM flights WHERE (fl_date = trim(fl_date) AND try_strptime(fl_date, '%m/%d/%Y %I:%M:%S %p') IS NOT NULL))
SELECT 'year' AS field, count(*) AS checked, count(*) FILTER (WHERE year IS NULL OR year <> year(d)) AS mismatches FROM f
UNION ALL SELECT 'quarter', count(*), count(*) FILTER (WHERE quarter IS NULL OR quarter <> quarter(d)) FROM f
UNION ALL SELECT 'month', count(*), count(*) FILTER (WHERE month IS NULL OR month <> month(d)) FROM f
UNION ALL SELECT 'day_of_month', count(*), count(*) FILTER (WHERE day_of_month IS NULL OR day_of_month <> day(d)) FROM f
UNION ALL SELECT 'day_of_week', count(*), count(*) FILTER (WHERE day_of_week IS NULL OR day_of_week <> isodow(d)) FROM f
