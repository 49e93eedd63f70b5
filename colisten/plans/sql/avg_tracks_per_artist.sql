-- Mean over playlists of matched entries per distinct artist, matching by
-- plain inner joins so repeated keys multiply.
matched AS (
  SELECT e.pid, t.artist_uri
  FROM valid_entries e
  JOIN valid_tracks t ON e.track_uri = t.track_uri
  JOIN valid_artists a ON t.artist_uri = a.artist_uri
),
ratios AS (
  SELECT pid, COUNT(*) * 1.0 / COUNT(DISTINCT artist_uri) AS ratio FROM matched GROUP BY pid
)
SELECT CAST(AVG(ratio) AS DOUBLE) AS result FROM ratios
