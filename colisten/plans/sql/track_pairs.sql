-- Every ordered pair of a playlist's entry rows with different tracks.
SELECT a.pid, a.track_uri AS track1, b.track_uri AS track2
FROM valid_entries a JOIN valid_entries b ON a.pid = b.pid
WHERE a.track_uri <> b.track_uri
