SELECT source_file, count(*) AS stored_rows, count(DISTINCT listen_id) AS listens, count(DISTINCT user_name) AS users,
       min(listened_at_ts) AS first_listened_at, max(listened_at_ts) AS last_listened_at,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM listen_log GROUP BY source_file ORDER BY source_file
