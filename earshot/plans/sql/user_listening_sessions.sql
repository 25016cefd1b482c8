WITH listens AS (
  SELECT listen_id, user_name, listened_at, listened_at_ts, track_key, source_file, ingested_at,
         CAST(listened_at_ts AS DATE) AS listen_date
  FROM (SELECT *, row_number() OVER (PARTITION BY listen_id ORDER BY ingested_at, source_file, user_name NULLS FIRST,
                                              listened_at_ts NULLS FIRST, listened_at NULLS FIRST,
                                              track_key NULLS FIRST) AS rn
        FROM listen_log)
  WHERE rn = 1
),
timed AS (
  SELECT user_name, date_diff('second', TIMESTAMP '1970-01-01', listened_at_ts) AS t
  FROM listens WHERE listened_at_ts IS NOT NULL
),
marked AS (
  -- A session starts at a user's first listen and after every gap of more than 30 minutes.
  SELECT user_name, t,
         CASE WHEN t - lag(t) OVER (PARTITION BY user_name ORDER BY t) <= 1800 THEN 0 ELSE 1 END AS starts
  FROM timed
),
numbered AS (
  SELECT user_name, t,
         sum(starts) OVER (PARTITION BY user_name ORDER BY t, starts DESC ROWS UNBOUNDED PRECEDING) AS session
  FROM marked
),
per_session AS (
  SELECT user_name, session, count(*) AS n, max(t) - min(t) AS length
  FROM numbered GROUP BY user_name, session
)
SELECT user_name,
       CAST(count(*) AS BIGINT) AS sessions,
       CAST(sum(n) AS BIGINT) AS listens,
       CAST(max(length) AS BIGINT) AS longest_session_seconds,
       CAST(max(n) AS BIGINT) AS longest_session_listens,
       CAST(avg(n) AS DOUBLE) AS mean_session_listens
FROM per_session
GROUP BY user_name
ORDER BY user_name NULLS FIRST
