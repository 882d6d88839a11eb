WITH marked AS (
  SELECT *, coalesce(
      lag(dest_airport_id) OVER w = origin_airport_id
      AND lag(arr_delay) OVER w >= 15
      AND lag(sched_arr + to_minutes(arr_delay)) OVER w > sched_dep - INTERVAL 30 MINUTE
      AND dep_delay >= 15, false) AS held_up
  FROM flight_legs
  WHERE NOT cancelled AND tail_num IS NOT NULL
  WINDOW w AS (PARTITION BY tail_num ORDER BY sched_dep, leg_id)
), chained AS (
  SELECT *, sum((NOT held_up)::INT) OVER (PARTITION BY tail_num ORDER BY sched_dep, leg_id) AS chain FROM marked
)
SELECT first(leg_id ORDER BY sched_dep, leg_id) AS root_leg_id, tail_num,
       first(arr_delay ORDER BY sched_dep, leg_id) AS root_arr_delay,
       count(*) - 1 AS held_up_legs,
       sum(dep_delay) FILTER (held_up)::BIGINT AS held_up_minutes,
       last(leg_id ORDER BY sched_dep, leg_id) AS last_leg_id
FROM chained
GROUP BY tail_num, chain
HAVING count(*) > 1
