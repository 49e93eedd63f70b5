-- Per playlist: entries, distinct tracks, repeats and resolved artists.
resolved AS (
  SELECT track_uri, MIN(artist_uri) AS artist_uri FROM valid_tracks GROUP BY track_uri
  HAVING MIN(artist_uri) IN (SELECT artist_uri FROM valid_artists)
)
SELECT e.pid, COUNT(*) AS entries, COUNT(DISTINCT e.track_uri) AS tracks,
       COUNT(*) - COUNT(DISTINCT e.track_uri) AS repeats,
       COUNT(DISTINCT r.artist_uri) AS artists
FROM valid_entries e LEFT JOIN resolved r ON e.track_uri = r.track_uri
GROUP BY e.pid
