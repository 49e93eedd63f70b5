-- The 100 tracks in the most distinct playlists.
p AS (SELECT track_uri, COUNT(DISTINCT pid) AS playlists FROM valid_entries GROUP BY track_uri)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY playlists DESC, track_uri) AS INTEGER) AS rank, track_uri, playlists
FROM p ORDER BY playlists DESC, track_uri LIMIT 100
