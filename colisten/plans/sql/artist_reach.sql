-- Per resolved artist: playlists, entries and distinct tracks.
resolved AS (
  SELECT track_uri, MIN(artist_uri) AS artist_uri FROM valid_tracks GROUP BY track_uri
),
looked AS (
  SELECT e.pid, e.track_uri, r.artist_uri
  FROM valid_entries e JOIN resolved r ON e.track_uri = r.track_uri
  WHERE r.artist_uri IN (SELECT artist_uri FROM valid_artists)
)
SELECT artist_uri, COUNT(DISTINCT pid) AS playlists, COUNT(*) AS entries,
       COUNT(DISTINCT track_uri) AS tracks
FROM looked GROUP BY artist_uri
