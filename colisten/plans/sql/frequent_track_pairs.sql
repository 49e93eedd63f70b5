-- Unordered pairs in at least max(2, ceil(0.005 * P)) playlists.
m AS (SELECT DISTINCT pid, track_uri FROM valid_entries),
th AS (SELECT GREATEST(2, CAST(CEIL(0.005 * COUNT(DISTINCT pid)) AS BIGINT)) AS t FROM m),
pairs AS (
  SELECT a.track_uri AS track_a, b.track_uri AS track_b, COUNT(*) AS playlists
  FROM m a JOIN m b ON a.pid = b.pid AND a.track_uri < b.track_uri
  GROUP BY a.track_uri, b.track_uri
)
SELECT track_a, track_b, playlists FROM pairs WHERE playlists >= (SELECT t FROM th)
