WITH listens AS (
  SELECT listen_id, user_name, listened_at, listened_at_ts, track_key, source_file, ingested_at,
         CAST(listened_at_ts AS DATE) AS listen_date
  FROM (SELECT *, row_number() OVER (PARTITION BY listen_id ORDER BY ingested_at, source_file, user_name NULLS FIRST,
                                              listened_at_ts NULLS FIRST, listened_at NULLS FIRST,
                                              track_key NULLS FIRST) AS rn
        FROM listen_log)
  WHERE rn = 1
)
SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS load_date,
       CAST(floor((epoch(ingested_at) - listened_at) / 86400) AS BIGINT) AS lag_days,
       count(*) AS listens, count(DISTINCT user_name) AS users
FROM listens GROUP BY 1, 2 ORDER BY 1, 2
