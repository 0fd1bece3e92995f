WITH p AS (SELECT DISTINCT disruption_id, batch_id, category, sub_category, severity FROM ({accepted_roads})),
m AS (
  SELECT *, CASE WHEN lag(batch_id) OVER w IS NOT NULL
                  AND lag(category) OVER w IS NOT DISTINCT FROM category
                  AND lag(sub_category) OVER w IS NOT DISTINCT FROM sub_category
                  AND lag(severity) OVER w IS NOT DISTINCT FROM severity THEN 0 ELSE 1 END AS s
  FROM p WINDOW w AS (PARTITION BY disruption_id ORDER BY batch_id)
), r AS (SELECT *, sum(s) OVER (PARTITION BY disruption_id ORDER BY batch_id) AS run FROM m),
g AS (
  SELECT disruption_id, run, any_value(category) AS category, any_value(sub_category) AS sub_category,
         any_value(severity) AS severity, min(batch_id) AS valid_from_batch, max(batch_id) AS valid_to_batch
  FROM r GROUP BY ALL
)
SELECT disruption_id, category, sub_category, severity, valid_from_batch, valid_to_batch,
       valid_to_batch = max(valid_to_batch) OVER (PARTITION BY disruption_id) AS is_current
FROM g
