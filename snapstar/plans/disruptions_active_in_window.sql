SELECT disruption_id, count(DISTINCT disrupted_road_id) AS n_segments, max(end_date_time) AS latest_end
FROM ({clean_roads})
WHERE start_date_time < TIMESTAMPTZ '2026-03-10 00:00:00+00' AND end_date_time >= TIMESTAMPTZ '2026-03-09 00:00:00+00'
GROUP BY disruption_id
