SELECT l.origin_airport_id, l.hour, l.legs, l.cancelled_share, l.avg_dep_delay, l.arrived, l.avg_arr_delay, l.late_share,
       a.val AS origin_airport
FROM (
  SELECT origin_airport_id, hour(sched_dep)::INT AS hour, count(*) AS legs,
         avg(cancelled::INT) AS cancelled_share,
         avg(greatest(dep_delay, 0)) FILTER (NOT cancelled AND dep_delay IS NOT NULL) AS avg_dep_delay,
         count(arr_delay) FILTER (NOT cancelled) AS arrived,
         avg(greatest(arr_delay, 0)) FILTER (NOT cancelled AND arr_delay IS NOT NULL) AS avg_arr_delay,
         avg((arr_delay >= 15)::INT) FILTER (NOT cancelled) AS late_share
  FROM flight_legs
  GROUP BY GROUPING SETS ((origin_airport_id, hour(sched_dep)), (hour(sched_dep)))
) l
LEFT JOIN airport_lookup a ON a.id = l.origin_airport_id
