WITH mended AS (
    SELECT sha256(concat(user_name, '|', listened_at, '|', track_key)) AS listen_id, user_name, listened_at,
           make_timestamp(listened_at * 1000000) AS listened_at_ts, track_key, source_file, ingested_at
    FROM listen_log WHERE track_key IN (SELECT track_key FROM track_dim)
)
SELECT *, listened_at_ts::DATE AS listen_date FROM mended
QUALIFY row_number() OVER (PARTITION BY listen_id ORDER BY ingested_at, source_file) = 1
