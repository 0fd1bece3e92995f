WITH e AS (
  SELECT DISTINCT snapshot_path, entity_pos, disruption_id,
         substr(regexp_extract(snapshot_path, '(\d{8}T\d{6})\.[^./]+$', 1), 3) AS batch_id
  FROM road_polls
), c AS (
  SELECT batch_id, disruption_id, count(*) AS n FROM e GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY n DESC, disruption_id ASC NULLS FIRST) AS rk,
         sum(n) OVER (PARTITION BY batch_id) AS total
  FROM c
)
SELECT batch_id, disruption_id AS top_disruption, n AS top_elements, total::BIGINT AS n_elements,
       n / total AS share
FROM r WHERE rk = 1
