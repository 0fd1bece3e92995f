SELECT batch_id, parent_station, count(*) AS n_connectors, count(*) FILTER (WHERE status = 'Available') AS n_available,
       count(*) FILTER (WHERE status = 'Available') / count(*) AS share_available
FROM ({accepted_chargers}) GROUP BY ALL
