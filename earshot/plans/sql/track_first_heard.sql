WITH listens AS (
  SELECT listen_id, user_name, listened_at, listened_at_ts, track_key, source_file, ingested_at,
         CAST(listened_at_ts AS DATE) AS listen_date
  FROM (SELECT *, row_number() OVER (PARTITION BY listen_id ORDER BY ingested_at, source_file, user_name NULLS FIRST,
                                              listened_at_ts NULLS FIRST, listened_at NULLS FIRST,
                                              track_key NULLS FIRST) AS rn
        FROM listen_log)
  WHERE rn = 1
)
, known AS (
  SELECT l.* FROM listens l WHERE l.listened_at_ts IS NOT NULL AND l.track_key IN (SELECT track_key FROM track_dim)),
firsts AS (SELECT track_key, user_name, listened_at_ts,
                  row_number() OVER (PARTITION BY track_key ORDER BY listened_at_ts, listen_id) AS rn FROM known)
SELECT k.track_key, t.artist_name, t.track_name, f.listened_at_ts AS first_heard_at, f.user_name AS first_listener,
       count(*) AS listens, count(DISTINCT k.user_name) AS listeners
FROM known k JOIN firsts f ON f.track_key = k.track_key AND f.rn = 1
JOIN track_dim t ON t.track_key = k.track_key
GROUP BY k.track_key, t.artist_name, t.track_name, f.listened_at_ts, f.user_name
ORDER BY first_heard_at, k.track_key
