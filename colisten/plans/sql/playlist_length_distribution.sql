-- Playlists per length.
l AS (SELECT pid, COUNT(*) AS length FROM valid_entries GROUP BY pid)
SELECT length, COUNT(*) AS playlists FROM l GROUP BY length
