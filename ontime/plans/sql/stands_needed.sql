-- Most aircraft standing at an airport at once, per day: tried at each moment one starts to stand.
WITH ordered AS (
    SELECT dest_airport_id AS airport_id, sched_arr + arr_delay * INTERVAL 1 MINUTE AS comes,
           lead(origin_airport_id) OVER tail AS next_origin,
           lead(sched_dep + dep_delay * INTERVAL 1 MINUTE) OVER tail AS leaves
    FROM flight_legs WHERE NOT cancelled AND tail_num IS NOT NULL
    WINDOW tail AS (PARTITION BY tail_num ORDER BY sched_dep, leg_id)
),
stays AS (SELECT airport_id, comes, leaves FROM ordered WHERE next_origin = airport_id AND leaves > comes),
touched AS (
    SELECT airport_id, comes, leaves, unnest(generate_series(date_trunc('day', comes), date_trunc('day', leaves - INTERVAL 1 MICROSECOND), INTERVAL 1 DAY)) AS day
    FROM stays
),
tried AS (SELECT DISTINCT airport_id, day, greatest(comes, day) AS moment FROM touched),
counted AS (
    SELECT m.airport_id, m.day, m.moment, count(*) AS standing
    FROM tried m JOIN touched s ON s.airport_id = m.airport_id AND s.day = m.day AND s.comes <= m.moment AND s.leaves > m.moment
    GROUP BY ALL
),
peaks AS (SELECT airport_id, day, max(standing) AS peak, arg_min(moment, (-standing, moment)) AS peak_at FROM counted GROUP BY ALL)
SELECT p.airport_id, p.day::DATE AS day, p.peak, p.peak_at, a.val AS airport FROM peaks p LEFT JOIN airport_lookup a ON a.id = p.airport_id
