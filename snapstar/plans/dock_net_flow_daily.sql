WITH f AS (
  SELECT * FROM ({accepted_docks}) QUALIFY row_number() OVER (PARTITION BY bike_point_id, updated_at ORDER BY batch_id) = 1
), d AS (
  SELECT bike_point_id, updated_at,
         nb_standard_bikes + nb_e_bikes - lag(nb_standard_bikes + nb_e_bikes) OVER (PARTITION BY bike_point_id ORDER BY updated_at) AS delta
  FROM f
)
SELECT bike_point_id AS source_id, CAST(updated_at AT TIME ZONE 'UTC' AS DATE) AS day,
       coalesce(sum(delta) FILTER (WHERE delta > 0), 0)::BIGINT AS arrivals,
       coalesce(sum(-delta) FILTER (WHERE delta < 0), 0)::BIGINT AS departures,
       count(*) AS n_changes
FROM d GROUP BY ALL
