-- Mean over playlists of counted entries per distinct artist, each track
-- resolved to its smallest artist URI when that artist exists.
resolved AS (
  SELECT track_uri, MIN(artist_uri) AS artist_uri FROM valid_tracks GROUP BY track_uri
),
counted AS (
  SELECT e.pid, r.artist_uri
  FROM valid_entries e
  JOIN resolved r ON e.track_uri = r.track_uri
  WHERE r.artist_uri IN (SELECT artist_uri FROM valid_artists)
),
ratios AS (
  SELECT pid, COUNT(*) * 1.0 / COUNT(DISTINCT artist_uri) AS ratio FROM counted GROUP BY pid
)
SELECT CAST(AVG(ratio) AS DOUBLE) AS result FROM ratios
