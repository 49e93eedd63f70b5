-- All three co-occurrence scores of every track sharing a playlist with the anchor.
m AS (SELECT pid, track_uri, COUNT(*) AS m FROM valid_entries GROUP BY pid, track_uri),
a AS (SELECT pid, m AS ma FROM m WHERE track_uri = 'catalog:track:FR8Mwf2IBvLJJDBW8NSYL2')
SELECT m.track_uri AS track2, CAST(SUM(m.m * a.ma) AS BIGINT) AS pairs,
       CAST(SUM(m.m) AS BIGINT) AS entries, COUNT(*) AS playlists
FROM m JOIN a ON m.pid = a.pid
WHERE m.track_uri <> 'catalog:track:FR8Mwf2IBvLJJDBW8NSYL2'
GROUP BY m.track_uri
