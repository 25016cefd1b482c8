WITH listens AS (
  SELECT user_name, track_key, artist_name, day, CAST(year(day) AS INTEGER) AS year
  FROM (SELECT DISTINCT user_name, listened_at, track_key,
               DATE '1970-01-01' + CAST(floor(listened_at / 86400.0) AS INTEGER) AS day FROM listen_log)
  JOIN track_dim USING (track_key)
), top_tracks AS (
  SELECT user_name, year, track_key, count(*) AS n FROM listens GROUP BY user_name, year, track_key
  QUALIFY row_number() OVER (PARTITION BY user_name, year ORDER BY n DESC, track_key) = 1
), top_artists AS (
  SELECT user_name, year, artist_name, count(*) AS n FROM listens WHERE artist_name IS NOT NULL GROUP BY user_name, year, artist_name
  QUALIFY row_number() OVER (PARTITION BY user_name, year ORDER BY n DESC, artist_name) = 1
), totals AS (
  SELECT user_name, year, count(*) AS listens, count(DISTINCT day) AS active_days, count(DISTINCT track_key) AS tracks,
         count(DISTINCT artist_name) AS artists
  FROM listens GROUP BY ALL
)
SELECT s.*, t.track_key AS top_track_key, t.n AS top_track_listens, a.artist_name AS top_artist, a.n AS top_artist_listens
FROM totals s JOIN top_tracks t ON s.user_name = t.user_name AND s.year = t.year
LEFT JOIN top_artists a ON s.user_name = a.user_name AND s.year = a.year
