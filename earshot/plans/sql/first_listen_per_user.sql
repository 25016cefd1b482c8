WITH listens AS (
  SELECT listen_id, user_name, listened_at, listened_at_ts, track_key, source_file, ingested_at,
         CAST(listened_at_ts AS DATE) AS listen_date
  FROM (SELECT *, row_number() OVER (PARTITION BY listen_id ORDER BY ingested_at, source_file, user_name NULLS FIRST,
                                              listened_at_ts NULLS FIRST, listened_at NULLS FIRST,
                                              track_key NULLS FIRST) AS rn
        FROM listen_log)
  WHERE rn = 1
)
SELECT user_name, first_listened_at, artist_name, track_name, release_name
FROM (SELECT l.user_name, l.listened_at_ts AS first_listened_at, t.artist_name, t.track_name, t.release_name,
             row_number() OVER (PARTITION BY l.user_name ORDER BY l.listened_at_ts, l.listen_id) AS rn
      FROM listens l JOIN track_dim t ON l.track_key = t.track_key
      WHERE l.listened_at_ts IS NOT NULL)
WHERE rn = 1 ORDER BY user_name
