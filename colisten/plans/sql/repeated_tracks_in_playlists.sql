-- Tracks listed two or more times in one playlist.
SELECT pid, track_uri, COUNT(*) AS times FROM valid_entries GROUP BY pid, track_uri HAVING COUNT(*) >= 2
