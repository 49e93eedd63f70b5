-- The anchor's best partner by the 'playlists' score, named after choosing.
m AS (SELECT pid, track_uri, COUNT(*) AS m FROM valid_entries GROUP BY pid, track_uri),
a AS (SELECT pid, m AS ma FROM m WHERE track_uri = 'catalog:track:FR8Mwf2IBvLJJDBW8NSYL2'),
scores AS (
  SELECT m.track_uri AS track2, CAST(SUM(m.m * a.ma) AS BIGINT) AS pairs,
         CAST(SUM(m.m) AS BIGINT) AS entries, COUNT(*) AS playlists
  FROM m JOIN a ON m.pid = a.pid WHERE m.track_uri <> 'catalog:track:FR8Mwf2IBvLJJDBW8NSYL2' GROUP BY m.track_uri
),
winner AS (SELECT track2, playlists AS count FROM scores ORDER BY playlists DESC, track2 ASC LIMIT 1)
SELECT t1.track_uri AS track1, t1.track_name AS track1Name, w.track2, t2.track_name AS track2Name,
       w.count
FROM winner w
JOIN valid_tracks t1 ON t1.track_uri = 'catalog:track:FR8Mwf2IBvLJJDBW8NSYL2'
JOIN valid_tracks t2 ON t2.track_uri = w.track2
