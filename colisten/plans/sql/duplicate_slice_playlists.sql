SELECT pid, COUNT(*) AS rows, COUNT(DISTINCT slice_file) AS files,
       COUNT(DISTINCT (name, num_followers, modified_at, tracks)) AS versions
FROM slice_playlists GROUP BY pid HAVING COUNT(*) >= 2
