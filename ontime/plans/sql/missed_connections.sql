SELECT c.*, a.val AS airport
FROM (
  SELECT i.dest_airport_id AS airport_id, i.op_unique_carrier, count(*) AS connections,
         count(*) FILTER (o.sched_dep + to_minutes(o.dep_delay) < i.sched_arr + to_minutes(i.arr_delay) + INTERVAL 30 MINUTE) AS missed,
         missed / connections AS missed_share
  FROM flight_legs i
  JOIN flight_legs o
    ON o.op_unique_carrier = i.op_unique_carrier AND o.origin_airport_id = i.dest_airport_id
   AND o.dest_airport_id != i.origin_airport_id
   AND o.sched_dep BETWEEN i.sched_arr + INTERVAL 45 MINUTE AND i.sched_arr + INTERVAL 240 MINUTE
  WHERE NOT i.cancelled AND NOT o.cancelled AND i.arr_delay IS NOT NULL AND o.dep_delay IS NOT NULL
  GROUP BY ALL
) c
LEFT JOIN airport_lookup a ON a.id = c.airport_id
