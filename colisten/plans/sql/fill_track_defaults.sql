SELECT t.track_uri, COALESCE(t.track_name, '') AS track_name, COALESCE(t.duration_ms, 0) AS duration_ms,
       t.artist_uri, COALESCE(t.album_uri, '') AS album_uri, COALESCE(t.album_name, '') AS album_name
FROM (SELECT UNNEST(tracks) AS t FROM slice_playlists)
