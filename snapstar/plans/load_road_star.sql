WITH a AS ({accepted_roads}),
ct AS ({insert_closure_kinds}),
dd AS ({upsert_disruption_dimension}),
ss AS ({upsert_segment_dimension}),
f AS (
  SELECT * FROM a QUALIFY row_number() OVER (
    PARTITION BY closure, directions, disruption_id, rtrim(disrupted_road_id) ORDER BY batch_id DESC) = 1
)
SELECT ct.id AS closure_type_id, dd.id AS disruption_id, ss.id AS segment_id, f.start_date_time, f.end_date_time
FROM f JOIN ct ON ct.closure = f.closure AND ct.directions = f.directions
JOIN dd ON dd.source_id = f.disruption_id JOIN ss ON ss.source_id = rtrim(f.disrupted_road_id)
