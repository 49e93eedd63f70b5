-- Best partner of every track by the product score, named after choosing.
m AS (SELECT pid, track_uri, COUNT(*) AS m FROM valid_entries GROUP BY pid, track_uri),
pc AS (
  SELECT a.track_uri AS track1, b.track_uri AS track2, CAST(SUM(a.m * b.m) AS BIGINT) AS count
  FROM m a JOIN m b ON a.pid = b.pid WHERE a.track_uri <> b.track_uri
  GROUP BY a.track_uri, b.track_uri
),
best AS (
  SELECT track1, track2, count FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY track1 ORDER BY count DESC, track2) AS rn FROM pc
  ) WHERE rn = 1
)
SELECT b.track1, t1.track_name AS track1Name, b.track2, t2.track_name AS track2Name, b.count
FROM best b
JOIN valid_tracks t1 ON t1.track_uri = b.track1
JOIN valid_tracks t2 ON t2.track_uri = b.track2
