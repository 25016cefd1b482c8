WITH listens AS (
  SELECT listen_id, user_name, listened_at, listened_at_ts, track_key, source_file, ingested_at,
         CAST(listened_at_ts AS DATE) AS listen_date
  FROM (SELECT *, row_number() OVER (PARTITION BY listen_id ORDER BY ingested_at, source_file, user_name NULLS FIRST,
                                              listened_at_ts NULLS FIRST, listened_at NULLS FIRST,
                                              track_key NULLS FIRST) AS rn
        FROM listen_log)
  WHERE rn = 1
)
, user_weeks AS (
  SELECT DISTINCT user_name, CAST(date_trunc('week', listened_at_ts) AS DATE) AS w FROM listens
  WHERE listened_at_ts IS NOT NULL),
cohorts AS (SELECT user_name, min(w) AS cw FROM user_weeks GROUP BY user_name),
sizes AS (SELECT cw, count(*) AS n FROM cohorts GROUP BY cw),
grid AS (SELECT cw, n, unnest(range(0, ((SELECT max(w) FROM user_weeks) - cw) // 7 + 1)) AS off FROM sizes),
active AS (SELECT c.cw, (u.w - c.cw) // 7 AS off, count(*) AS a
           FROM user_weeks u JOIN cohorts c ON u.user_name = c.user_name GROUP BY c.cw, (u.w - c.cw) // 7)
SELECT g.cw AS cohort_week, CAST(g.off AS INTEGER) AS week_offset, CAST(g.n AS BIGINT) AS cohort_size,
       CAST(coalesce(a.a, 0) AS BIGINT) AS active_users, coalesce(a.a, 0)::DOUBLE / g.n AS retention
FROM grid g LEFT JOIN active a ON a.cw = g.cw AND a.off = g.off ORDER BY 1, 2
