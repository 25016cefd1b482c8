SELECT (SELECT count(*) FROM listen_log) AS listen_rows,
       (SELECT count(*) FROM track_dim) AS track_rows,
       (SELECT count(*) FROM quarantine_log) AS quarantine_rows,
       (SELECT count(*) FROM (SELECT listen_id FROM listen_log GROUP BY listen_id HAVING count(*) > 1)) AS duplicate_listen_ids,
       (SELECT count(*) FROM listen_log WHERE user_name IS NULL OR listened_at IS NULL OR track_key IS NULL)
           AS null_required_listens,
       (SELECT count(*) FROM listen_log l WHERE track_key IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM track_dim t WHERE t.track_key = l.track_key)) AS orphan_listens,
       (SELECT count(*) FROM listen_log WHERE user_name IS NOT NULL AND listened_at IS NOT NULL AND track_key IS NOT NULL
            AND listen_id IS DISTINCT FROM sha256(user_name || '|' || CAST(listened_at AS VARCHAR) || '|' || track_key))
           AS inconsistent_listen_ids,
       (SELECT count(*) FROM (SELECT track_key FROM track_dim GROUP BY track_key HAVING count(*) > 1))
           AS duplicate_track_keys,
       (SELECT count(*) FROM (SELECT source_file, line_number FROM quarantine_log GROUP BY 1, 2 HAVING count(*) > 1))
           AS duplicate_quarantine_keys
