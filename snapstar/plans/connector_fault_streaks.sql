WITH a AS (
  SELECT parent_station, connector_id, batch_id, coalesce(status IN ('Faulted', 'Unknown'), false) AS bad
  FROM ({accepted_chargers}) WHERE parent_station IS NOT NULL AND connector_id IS NOT NULL
), m AS (
  SELECT *, CASE WHEN bad AND NOT coalesce(lag(bad) OVER w, false) THEN 1 ELSE 0 END AS s
  FROM a WINDOW w AS (PARTITION BY parent_station, connector_id ORDER BY batch_id)
), r AS (
  SELECT *, sum(s) OVER (PARTITION BY parent_station, connector_id ORDER BY batch_id) AS run FROM m
)
SELECT parent_station, connector_id, min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id, count(*) AS n_polls
FROM r WHERE bad GROUP BY parent_station, connector_id, run
