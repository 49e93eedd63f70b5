-- The entries of each playlist's newest version.
WITH ranked AS (
    SELECT pid, tracks, row_number() OVER (PARTITION BY pid ORDER BY modified_at DESC, slice_file) AS age
    FROM slice_playlists
), elements AS (
    SELECT pid, unnest(tracks) AS t, unnest(range(len(tracks))) AS pos FROM ranked WHERE age = 1
)
SELECT pid, t.track_uri AS track_uri, pos::INTEGER AS pos FROM elements
