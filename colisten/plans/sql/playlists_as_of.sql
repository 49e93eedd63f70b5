-- Every playlist as it stood on 1 January of 2012 to 2018.
WITH dates AS (
    SELECT make_timestamp(year, 1, 1, 0, 0, 0) AS as_of FROM range(2012, 2019) AS years(year)
), ranked AS (
    SELECT as_of, pid, modified_at, name, num_followers, len(tracks) AS num_tracks,
           row_number() OVER (PARTITION BY as_of, pid ORDER BY modified_at DESC, slice_file) AS age
    FROM slice_playlists JOIN dates ON modified_at <= as_of
)
SELECT as_of, pid, modified_at, name, num_followers, num_tracks::INTEGER AS num_tracks FROM ranked WHERE age = 1
