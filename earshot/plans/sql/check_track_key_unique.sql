SELECT track_key, count(*) AS n_rows FROM track_dim GROUP BY track_key HAVING count(*) > 1 OR track_key IS NULL
