SELECT slice_file, pid, CAST(i - 1 AS INTEGER) AS idx, t.pos AS pos, t.track_uri
FROM (SELECT slice_file, pid, UNNEST(tracks) AS t, UNNEST(generate_series(1, len(tracks))) AS i FROM slice_playlists)
WHERE t.pos IS DISTINCT FROM CAST(i - 1 AS INTEGER)
