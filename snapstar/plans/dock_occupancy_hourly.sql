SELECT CAST(substr(batch_id, 8, 2) AS INTEGER) AS hour, count(*) AS n_rows,
       count(*) FILTER (WHERE nb_bikes = 0) / count(*) AS share_empty,
       count(*) FILTER (WHERE nb_empty_docks = 0) / count(*) AS share_full,
       avg(nb_bikes) AS mean_bikes
FROM ({accepted_docks}) GROUP BY 1
