-- The artist sharing the most distinct playlists with the anchor artist.
resolved AS (
  SELECT track_uri, MIN(artist_uri) AS artist_uri FROM valid_tracks GROUP BY track_uri
),
looked AS (
  SELECT e.pid, r.artist_uri
  FROM valid_entries e JOIN resolved r ON e.track_uri = r.track_uri
  WHERE r.artist_uri IN (SELECT artist_uri FROM valid_artists)
),
a AS (SELECT DISTINCT pid FROM looked WHERE artist_uri = 'catalog:artist:KPxBJPOVeII8pVeIrpc650'),
scores AS (
  SELECT l.artist_uri AS artist2, COUNT(DISTINCT l.pid) AS count
  FROM looked l JOIN a ON l.pid = a.pid
  WHERE l.artist_uri <> 'catalog:artist:KPxBJPOVeII8pVeIrpc650'
  GROUP BY l.artist_uri
)
SELECT 'catalog:artist:KPxBJPOVeII8pVeIrpc650' AS artist1, artist2, count
FROM scores ORDER BY count DESC, artist2 LIMIT 1
