SELECT listen_id, track_key, source_file FROM listen_log l
WHERE track_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM track_dim t WHERE t.track_key = l.track_key)
