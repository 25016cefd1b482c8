SELECT listen_id, source_file,
       concat_ws(',', CASE WHEN user_name IS NULL THEN 'user_name' END, CASE WHEN listened_at IS NULL THEN 'listened_at' END,
                 CASE WHEN track_key IS NULL THEN 'track_key' END) AS null_columns
FROM listen_log WHERE user_name IS NULL OR listened_at IS NULL OR track_key IS NULL
