WITH a AS ({accepted_chargers}),
l AS (
  SELECT connector_id AS source_id, arg_max(power_kw, batch_id) AS power_kw,
         arg_max(connector_type, batch_id) AS connector_type, min(batch_id) AS first_batch_id
  FROM a GROUP BY 1
)
SELECT row_number() OVER (ORDER BY first_batch_id, source_id) AS id, source_id, power_kw, connector_type FROM l
