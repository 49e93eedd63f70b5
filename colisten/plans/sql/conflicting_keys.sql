-- URIs with two or more distinct valid rows.
tv AS (SELECT track_uri AS uri, COUNT(DISTINCT (track_uri, track_name, duration_ms, artist_uri, album_uri, album_name)) AS versions,
              COUNT(*) AS rows FROM valid_tracks GROUP BY track_uri),
av AS (SELECT artist_uri AS uri, COUNT(DISTINCT (artist_uri, artist_name)) AS versions, COUNT(*) AS rows
       FROM valid_artists GROUP BY artist_uri)
SELECT 'track' AS kind, uri, versions, rows FROM tv WHERE versions >= 2
UNION ALL
SELECT 'artist' AS kind, uri, versions, rows FROM av WHERE versions >= 2
