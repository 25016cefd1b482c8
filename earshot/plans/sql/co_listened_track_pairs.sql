WITH listens AS (
  SELECT listen_id, user_name, listened_at, listened_at_ts, track_key, source_file, ingested_at,
         CAST(listened_at_ts AS DATE) AS listen_date
  FROM (SELECT *, row_number() OVER (PARTITION BY listen_id ORDER BY ingested_at, source_file, user_name NULLS FIRST,
                                              listened_at_ts NULLS FIRST, listened_at NULLS FIRST,
                                              track_key NULLS FIRST) AS rn
        FROM listen_log)
  WHERE rn = 1
)
, user_tracks AS (SELECT DISTINCT user_name, track_key FROM listens WHERE track_key IS NOT NULL),
listeners AS (SELECT track_key, count(*) AS n FROM user_tracks GROUP BY track_key),
pairs AS (SELECT a.track_key AS t, b.track_key AS o, count(*) AS s
          FROM user_tracks a JOIN user_tracks b ON a.user_name = b.user_name AND a.track_key <> b.track_key
          GROUP BY a.track_key, b.track_key HAVING count(*) >= 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY t ORDER BY s DESC, o) AS rk FROM pairs)
SELECT r.t AS track_key, r.o AS other_key, CAST(r.s AS BIGINT) AS shared_listeners,
       CAST(la.n AS BIGINT) AS track_listeners, CAST(lb.n AS BIGINT) AS other_listeners, CAST(r.rk AS INTEGER) AS rank
FROM ranked r JOIN listeners la ON la.track_key = r.t JOIN listeners lb ON lb.track_key = r.o
WHERE r.rk <= 20
