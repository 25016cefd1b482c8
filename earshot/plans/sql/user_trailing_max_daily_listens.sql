WITH listens AS (
  SELECT listen_id, user_name, listened_at, listened_at_ts, track_key, source_file, ingested_at,
         CAST(listened_at_ts AS DATE) AS listen_date
  FROM (SELECT *, row_number() OVER (PARTITION BY listen_id ORDER BY ingested_at, source_file, user_name NULLS FIRST,
                                              listened_at_ts NULLS FIRST, listened_at NULLS FIRST,
                                              track_key NULLS FIRST) AS rn
        FROM listen_log)
  WHERE rn = 1
)
, counts AS (
  SELECT user_name, listen_date, count(*) AS listens FROM listens
  WHERE listen_date IS NOT NULL GROUP BY user_name, listen_date)
SELECT user_name, listen_date, listens,
       max(listens) OVER (PARTITION BY user_name ORDER BY listen_date
                          RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS trailing_max
FROM counts
