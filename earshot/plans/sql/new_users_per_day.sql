WITH listens AS (
  SELECT listen_id, user_name, listened_at, listened_at_ts, track_key, source_file, ingested_at,
         CAST(listened_at_ts AS DATE) AS listen_date
  FROM (SELECT *, row_number() OVER (PARTITION BY listen_id ORDER BY ingested_at, source_file, user_name NULLS FIRST,
                                              listened_at_ts NULLS FIRST, listened_at NULLS FIRST,
                                              track_key NULLS FIRST) AS rn
        FROM listen_log)
  WHERE rn = 1
)
, firsts AS (
  SELECT user_name, min(listen_date) AS d FROM listens WHERE listened_at_ts IS NOT NULL GROUP BY user_name),
per_day AS (SELECT d, count(*) AS n FROM firsts GROUP BY d),
calendar AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS date FROM firsts)
SELECT c.date, CAST(coalesce(p.n, 0) AS BIGINT) AS new_users,
       CAST(sum(coalesce(p.n, 0)) OVER (ORDER BY c.date) AS BIGINT) AS total_users
FROM calendar c LEFT JOIN per_day p ON p.d = c.date ORDER BY c.date
