SELECT listen_id, count(*) AS n_rows FROM listen_log GROUP BY listen_id HAVING count(*) > 1 OR listen_id IS NULL
