-- Consistency of derived delay columns.
WITH f AS (
    SELECT *, coalesce(carrier_delay, 0)::DOUBLE + coalesce(weather_delay, 0) + coalesce(nas_delay, 0)
              + coalesce(security_delay, 0) + coalesce(late_aircraft_delay, 0) AS causes
    FROM flights
)
SELECT 'dep_clamp' AS check_name, count(*) FILTER (WHERE dep_delay IS NOT NULL) AS checked,
       count(*) FILTER (WHERE dep_delay IS NOT NULL AND ((dep_delay IS NULL OR isnan(dep_delay)) OR (dep_delay_new IS NULL OR isnan(dep_delay_new)) OR dep_delay_new <> greatest(dep_delay, 0))) AS violations FROM f
UNION ALL
SELECT 'arr_clamp', count(*) FILTER (WHERE arr_delay IS NOT NULL),
       count(*) FILTER (WHERE arr_delay IS NOT NULL AND ((arr_delay IS NULL OR isnan(arr_delay)) OR (arr_delay_new IS NULL OR isnan(arr_delay_new)) OR arr_delay_new <> greatest(arr_delay, 0))) FROM f
UNION ALL
SELECT 'dep_flag', count(*) FILTER (WHERE dep_delay IS NOT NULL),
       count(*) FILTER (WHERE dep_delay IS NOT NULL AND ((dep_delay IS NULL OR isnan(dep_delay)) OR (dep_del15 IS NULL OR isnan(dep_del15)) OR dep_del15 <> CASE WHEN dep_delay >= 15 THEN 1 ELSE 0 END)) FROM f
UNION ALL
SELECT 'arr_flag', count(*) FILTER (WHERE arr_delay IS NOT NULL),
       count(*) FILTER (WHERE arr_delay IS NOT NULL AND ((arr_delay IS NULL OR isnan(arr_delay)) OR (arr_del15 IS NULL OR isnan(arr_del15)) OR arr_del15 <> CASE WHEN arr_delay >= 15 THEN 1 ELSE 0 END)) FROM f
UNION ALL
SELECT 'cause_sum', count(*) FILTER (WHERE arr_delay >= 15),
       count(*) FILTER (WHERE arr_delay >= 15 AND ((arr_delay IS NULL OR isnan(arr_delay)) OR isnan(causes) OR causes <> arr_delay)) FROM f
UNION ALL
SELECT 'cancel_code', count(*) FILTER (WHERE cancelled = 1),
       count(*) FILTER (WHERE cancelled = 1 AND cancellation_code IS NULL) FROM f
