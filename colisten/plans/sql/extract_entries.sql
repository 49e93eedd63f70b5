SELECT CAST(pid AS VARCHAR) AS pid, t.track_uri, CAST(i - 1 AS INTEGER) AS pos
FROM (SELECT pid, UNNEST(tracks) AS t, UNNEST(generate_series(1, len(tracks))) AS i FROM slice_playlists)
