-- The ten tracks sharing the most distinct playlists with the anchor.
a AS (SELECT DISTINCT pid FROM valid_entries WHERE track_uri = 'catalog:track:FR8Mwf2IBvLJJDBW8NSYL2'),
scores AS (
  SELECT e.track_uri, COUNT(DISTINCT e.pid) AS playlists
  FROM valid_entries e JOIN a ON e.pid = a.pid WHERE e.track_uri <> 'catalog:track:FR8Mwf2IBvLJJDBW8NSYL2' GROUP BY e.track_uri
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY playlists DESC, track_uri) AS INTEGER) AS rank, track_uri,
       playlists
FROM scores ORDER BY playlists DESC, track_uri LIMIT 10
