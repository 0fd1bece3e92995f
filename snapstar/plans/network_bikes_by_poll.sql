SELECT batch_id, strptime('20' || batch_id, '%Y%m%dT%H%M%S') AS polled_at, count(*) AS n_docks,
       sum(nb_bikes)::BIGINT AS total_bikes, sum(nb_e_bikes)::BIGINT AS total_e_bikes,
       count(*) FILTER (WHERE nb_bikes = 0) AS n_empty, count(*) FILTER (WHERE nb_empty_docks = 0) AS n_full
FROM ({accepted_docks}) GROUP BY batch_id
