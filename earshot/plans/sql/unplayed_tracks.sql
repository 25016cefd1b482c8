SELECT * FROM track_dim t
WHERE NOT EXISTS (SELECT 1 FROM listen_log l WHERE l.track_key = t.track_key)
