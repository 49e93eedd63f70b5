-- Per playlist: matched entries per distinct artist.
counts AS (
  SELECT e.pid, t.artist_uri, COUNT(*) AS n
  FROM valid_entries e
  JOIN valid_tracks t ON e.track_uri = t.track_uri
  JOIN valid_artists a ON t.artist_uri = a.artist_uri
  GROUP BY e.pid, t.artist_uri
)
SELECT pid, CAST(SUM(n) AS DOUBLE) / COUNT(*) AS ratio FROM counts GROUP BY pid
