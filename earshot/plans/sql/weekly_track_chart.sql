WITH listens AS (
  SELECT DISTINCT user_name, listened_at, track_key FROM listen_log
  WHERE track_key IN (SELECT track_key FROM track_dim)
), plays AS (
  SELECT CAST(date_trunc('week', DATE '1970-01-01' + CAST(floor(listened_at / 86400.0) AS INTEGER)) AS DATE) AS week_start,
         track_key, count(*) AS listens, count(DISTINCT user_name) AS listeners
  FROM listens GROUP BY ALL
), chart AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY week_start ORDER BY listens DESC, track_key) AS INTEGER) AS rank
  FROM plays QUALIFY rank <= 40
)
SELECT c.week_start, c.rank, c.track_key, t.artist_name, t.track_name, c.listens, c.listeners,
       (SELECT max(p.rank) FROM chart p WHERE p.track_key = c.track_key AND p.week_start = c.week_start - 7) AS previous_rank,
       (SELECT min(p.rank) FROM chart p WHERE p.track_key = c.track_key AND p.week_start <= c.week_start) AS peak_rank,
       (SELECT count(*) FROM chart p WHERE p.track_key = c.track_key AND p.week_start <= c.week_start) AS weeks_on_chart
FROM chart c JOIN track_dim t USING (track_key)
ORDER BY c.week_start, c.rank
