SELECT pid, name, num_followers, modified_at, CAST(len(tracks) AS INTEGER) AS num_tracks, slice_file
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY pid ORDER BY modified_at DESC, slice_file) AS rn
      FROM slice_playlists)
WHERE rn = 1
