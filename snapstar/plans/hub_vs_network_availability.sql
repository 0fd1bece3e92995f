WITH a AS ({accepted_chargers}),
h AS (
  SELECT parent_station FROM a WHERE parent_station IS NOT NULL GROUP BY 1
  ORDER BY count(DISTINCT connector_id) DESC, parent_station LIMIT 1
)
SELECT batch_id,
       count(*) FILTER (WHERE parent_station = (SELECT parent_station FROM h)) AS hub_connectors,
       count(*) FILTER (WHERE parent_station = (SELECT parent_station FROM h) AND status = 'Available') AS hub_available,
       count(*) FILTER (WHERE parent_station IS DISTINCT FROM (SELECT parent_station FROM h)) AS other_connectors,
       count(*) FILTER (WHERE parent_station IS DISTINCT FROM (SELECT parent_station FROM h) AND status = 'Available') AS other_available
FROM a GROUP BY batch_id
