WITH e AS (
  SELECT DISTINCT substr(regexp_extract(snapshot_path, '(\d{8}T\d{6})\.[^./]+$', 1), 3) AS batch_id,
         CASE WHEN strpos(id, '-') > 0 THEN substr(id, strpos(id, '-') + 1) END AS connector_id, id
  FROM connector_polls WHERE id IS NOT NULL
)
SELECT batch_id, connector_id, list_sort(list(id)) AS raw_ids FROM e GROUP BY ALL HAVING count(*) > 1
