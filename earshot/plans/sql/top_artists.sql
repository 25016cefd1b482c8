WITH listens AS (
  SELECT listen_id, user_name, listened_at, listened_at_ts, track_key, source_file, ingested_at,
         CAST(listened_at_ts AS DATE) AS listen_date
  FROM (SELECT *, row_number() OVER (PARTITION BY listen_id ORDER BY ingested_at, source_file, user_name NULLS FIRST,
                                              listened_at_ts NULLS FIRST, listened_at NULLS FIRST,
                                              track_key NULLS FIRST) AS rn
        FROM listen_log)
  WHERE rn = 1
)
SELECT t.artist_name, count(*) AS listens, count(DISTINCT l.user_name) AS listeners
FROM listens l JOIN track_dim t ON l.track_key = t.track_key
WHERE t.artist_name IS NOT NULL
GROUP BY t.artist_name ORDER BY listens DESC, t.artist_name LIMIT 10
