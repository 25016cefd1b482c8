SELECT listen_id, sha256(user_name || '|' || CAST(listened_at AS VARCHAR) || '|' || track_key) AS expected_listen_id,
       source_file
FROM listen_log
WHERE user_name IS NOT NULL AND listened_at IS NOT NULL AND track_key IS NOT NULL
  AND listen_id IS DISTINCT FROM sha256(user_name || '|' || CAST(listened_at AS VARCHAR) || '|' || track_key)
