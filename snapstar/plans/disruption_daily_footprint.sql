SELECT batch_id, disruption_id, count(DISTINCT disrupted_road_id) AS n_segments,
       count(DISTINCT disrupted_road_id) FILTER (WHERE closure = 'Closed') AS n_closed,
       count(DISTINCT rtrim(street_name)) AS n_streets
FROM ({accepted_roads}) GROUP BY ALL
