SELECT slice_file, COUNT(*) AS playlists, CAST(SUM(len(tracks)) AS BIGINT) AS entries,
       COUNT(*) FILTER (WHERE len(tracks) = 0) AS empty_playlists, MIN(pid) AS min_pid, MAX(pid) AS max_pid
FROM slice_playlists GROUP BY slice_file
