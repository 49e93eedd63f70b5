-- One existing artist per entry, never fanned out.
resolved AS (
  SELECT track_uri, MIN(artist_uri) AS artist_uri FROM valid_tracks GROUP BY track_uri
)
SELECT e.pid, r.artist_uri
FROM valid_entries e JOIN resolved r ON e.track_uri = r.track_uri
WHERE r.artist_uri IN (SELECT artist_uri FROM valid_artists)
