WITH listens AS (
  SELECT listen_id, user_name, listened_at, listened_at_ts, track_key, source_file, ingested_at,
         CAST(listened_at_ts AS DATE) AS listen_date
  FROM (SELECT *, row_number() OVER (PARTITION BY listen_id ORDER BY ingested_at, source_file, user_name NULLS FIRST,
                                              listened_at_ts NULLS FIRST, listened_at NULLS FIRST,
                                              track_key NULLS FIRST) AS rn
        FROM listen_log)
  WHERE rn = 1
)
SELECT user_name AS "user", n AS number_of_listens, listen_date AS date
FROM (SELECT user_name, listen_date, count(*) AS n,
             row_number() OVER (PARTITION BY user_name ORDER BY count(*) DESC, listen_date ASC NULLS LAST) AS rn
      FROM listens GROUP BY user_name, listen_date)
WHERE rn <= 3 ORDER BY 1, 2 DESC, 3
