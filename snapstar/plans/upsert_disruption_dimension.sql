WITH a AS ({accepted_roads}),
l AS (
  SELECT disruption_id AS source_id, arg_max(category, batch_id) AS category,
         arg_max(sub_category, batch_id) AS subcategory, arg_max(severity, batch_id) AS severity,
         min(batch_id) AS first_batch_id
  FROM a GROUP BY 1
)
SELECT row_number() OVER (ORDER BY first_batch_id, source_id) AS id, source_id, category, subcategory, severity FROM l
