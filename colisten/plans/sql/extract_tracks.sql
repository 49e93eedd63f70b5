SELECT t.track_uri, t.track_name, t.duration_ms, t.artist_uri, t.album_uri, t.album_name
FROM (SELECT UNNEST(tracks) AS t FROM slice_playlists)
