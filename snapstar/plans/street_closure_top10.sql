WITH t AS (
  SELECT rtrim(street_name) AS street, count(DISTINCT (batch_id, disrupted_road_id)) AS closed_segment_days
  FROM ({accepted_roads}) WHERE closure = 'Closed' AND street_name IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY closed_segment_days DESC, street) AS INTEGER) AS rank, street, closed_segment_days
FROM t ORDER BY rank LIMIT 10
