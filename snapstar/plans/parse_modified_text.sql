WITH t AS (
  SELECT DISTINCT unnest(additional_properties).modified AS modified
  FROM (SELECT * FROM dock_polls UNION ALL SELECT * FROM connector_polls)
)
SELECT modified,
       CASE WHEN regexp_full_match(modified, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:?\d{2})')
            THEN TRY_CAST(modified AS TIMESTAMPTZ) END AS instant,
       CAST(length(regexp_extract(modified, 'T\d{2}:\d{2}:\d{2}\.(\d+)', 1)) AS INTEGER) AS fraction_digits
FROM t WHERE modified IS NOT NULL
