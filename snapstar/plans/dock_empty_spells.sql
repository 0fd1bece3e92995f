WITH f AS (
  SELECT * FROM ({accepted_docks}) QUALIFY row_number() OVER (PARTITION BY bike_point_id, updated_at ORDER BY batch_id) = 1
), m AS (
  SELECT bike_point_id, updated_at, nb_standard_bikes + nb_e_bikes = 0 AS empty,
         lag(nb_standard_bikes + nb_e_bikes = 0) OVER w AS prev_empty, lead(updated_at) OVER w AS next_at
  FROM f WINDOW w AS (PARTITION BY bike_point_id ORDER BY updated_at)
), r AS (
  SELECT *, sum(CASE WHEN empty AND NOT coalesce(prev_empty, false) THEN 1 ELSE 0 END)
              OVER (PARTITION BY bike_point_id ORDER BY updated_at) AS spell
  FROM m
)
SELECT bike_point_id AS source_id, min(updated_at) AS started_at, arg_max(next_at, updated_at) AS ended_at,
       count(*) AS n_states
FROM r WHERE empty GROUP BY bike_point_id, spell
