-- Mean over playlists of matched entries per distinct album.
ratios AS (
  SELECT e.pid, COUNT(*) * 1.0 / COUNT(DISTINCT t.album_uri) AS ratio
  FROM valid_entries e JOIN valid_tracks t ON e.track_uri = t.track_uri
  GROUP BY e.pid
)
SELECT CAST(AVG(ratio) AS DOUBLE) AS result FROM ratios
