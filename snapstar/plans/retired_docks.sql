SELECT r.* FROM dock_registry r
WHERE r.source_id NOT IN (
  SELECT CAST(substr(id, 12) AS INTEGER) FROM dock_polls WHERE regexp_full_match(id, 'BikePoints_[0-9]+')
)
