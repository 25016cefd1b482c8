WITH listens AS (
  SELECT listen_id, user_name, listened_at, listened_at_ts, track_key, source_file, ingested_at,
         CAST(listened_at_ts AS DATE) AS listen_date
  FROM (SELECT *, row_number() OVER (PARTITION BY listen_id ORDER BY ingested_at, source_file, user_name NULLS FIRST,
                                              listened_at_ts NULLS FIRST, listened_at NULLS FIRST,
                                              track_key NULLS FIRST) AS rn
        FROM listen_log)
  WHERE rn = 1
)
, user_days AS (SELECT DISTINCT user_name, listen_date AS d FROM listens WHERE listened_at_ts IS NOT NULL),
islands AS (SELECT user_name, d, d - CAST(row_number() OVER (PARTITION BY user_name ORDER BY d) AS INTEGER) AS g
            FROM user_days),
runs AS (SELECT user_name, g, count(*) AS len, min(d) AS s, max(d) AS e FROM islands GROUP BY user_name, g),
ranked AS (SELECT *, max(len) OVER (PARTITION BY user_name) AS best FROM runs),
last_day AS (SELECT max(d) AS m FROM user_days)
SELECT user_name, CAST(sum(len) AS BIGINT) AS active_days, CAST(max(len) AS BIGINT) AS longest_streak,
       min(CASE WHEN len = best THEN s END) AS longest_streak_start,
       CAST(coalesce(max(CASE WHEN e = (SELECT m FROM last_day) THEN len END), 0) AS BIGINT) AS current_streak
FROM ranked GROUP BY user_name ORDER BY user_name
