WITH listens AS (
  SELECT listen_id, user_name, listened_at, listened_at_ts, track_key, source_file, ingested_at,
         CAST(listened_at_ts AS DATE) AS listen_date
  FROM (SELECT *, row_number() OVER (PARTITION BY listen_id ORDER BY ingested_at, source_file, user_name NULLS FIRST,
                                              listened_at_ts NULLS FIRST, listened_at NULLS FIRST,
                                              track_key NULLS FIRST) AS rn
        FROM listen_log)
  WHERE rn = 1
)
, timed AS (SELECT * FROM listens WHERE listened_at_ts IS NOT NULL),
total AS (SELECT count(DISTINCT user_name) AS t FROM timed)
SELECT listen_date AS date, count(DISTINCT user_name) AS number_active_users,
       round(100.0::DOUBLE * count(DISTINCT user_name) / (SELECT t FROM total), 2) AS percentage_active_users
FROM timed GROUP BY listen_date ORDER BY date
