SELECT t.artist_uri, t.artist_name FROM (SELECT UNNEST(tracks) AS t FROM slice_playlists)
