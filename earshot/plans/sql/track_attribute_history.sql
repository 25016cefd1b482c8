WITH unpivoted AS (
    SELECT track_key, load_seq, unnest([
        {'a': 'recording_msid', 'v': recording_msid}, {'a': 'artist_msid', 'v': artist_msid}, {'a': 'release_msid', 'v': release_msid},
        {'a': 'artist_name', 'v': artist_name}, {'a': 'track_name', 'v': track_name}, {'a': 'release_name', 'v': release_name}]) AS x
    FROM track_versions
), compared AS (
    SELECT track_key, load_seq, x.a AS attribute, lag(x.v) OVER w AS old_value, x.v AS new_value, row_number() OVER w AS version
    FROM unpivoted WINDOW w AS (PARTITION BY track_key, x.a ORDER BY load_seq)
)
SELECT track_key, load_seq, attribute, old_value, new_value
FROM compared WHERE version > 1 AND old_value IS DISTINCT FROM new_value
