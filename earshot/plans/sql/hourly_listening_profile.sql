WITH listens AS (
  SELECT listen_id, user_name, listened_at, listened_at_ts, track_key, source_file, ingested_at,
         CAST(listened_at_ts AS DATE) AS listen_date
  FROM (SELECT *, row_number() OVER (PARTITION BY listen_id ORDER BY ingested_at, source_file, user_name NULLS FIRST,
                                              listened_at_ts NULLS FIRST, listened_at NULLS FIRST,
                                              track_key NULLS FIRST) AS rn
        FROM listen_log)
  WHERE rn = 1
)
, timed AS (
  SELECT isodow(listened_at_ts) AS wd, hour(listened_at_ts) AS h, user_name FROM listens
  WHERE listened_at_ts IS NOT NULL),
slots AS (SELECT CAST(i // 24 + 1 AS INTEGER) AS wd, CAST(i % 24 AS INTEGER) AS h FROM range(0, 168) r(i))
SELECT s.wd AS weekday, s.h AS hour, CAST(count(t.user_name) AS BIGINT) AS listens,
       CAST(count(DISTINCT t.user_name) AS BIGINT) AS listeners,
       CASE WHEN (SELECT count(*) FROM timed) > 0
            THEN 100.0::DOUBLE * count(t.user_name) / (SELECT count(*) FROM timed) ELSE 0.0 END AS share
FROM slots s LEFT JOIN timed t ON t.wd = s.wd AND t.h = s.h
GROUP BY s.wd, s.h ORDER BY s.wd, s.h
