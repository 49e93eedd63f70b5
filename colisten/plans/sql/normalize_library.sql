WITH el AS (
  SELECT pid, UNNEST(tracks) AS t, UNNEST(generate_series(1, len(tracks))) AS i FROM slice_playlists
)
SELECT 'playlists' AS table_name, CAST(pid AS VARCHAR) AS f1, replace(name, ',', '.') AS f2,
       CAST(num_followers AS VARCHAR) AS f3, NULL AS f4, NULL AS f5, NULL AS f6
FROM slice_playlists
UNION ALL
SELECT DISTINCT 'tracks', t.track_uri, replace(t.track_name, ',', '.'), CAST(t.duration_ms AS VARCHAR),
       t.artist_uri, t.album_uri, replace(t.album_name, ',', '.')
FROM el
UNION ALL
SELECT DISTINCT 'artists', t.artist_uri, replace(t.artist_name, ',', '.'), NULL, NULL, NULL, NULL FROM el
UNION ALL
SELECT 'entries', CAST(pid AS VARCHAR), t.track_uri, CAST(i - 1 AS VARCHAR), NULL, NULL, NULL FROM el
