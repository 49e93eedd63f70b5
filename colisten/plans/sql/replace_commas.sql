SELECT track_uri, replace(track_name, ',', '.') AS track_name, duration_ms, artist_uri, album_uri,
       replace(album_name, ',', '.') AS album_name
FROM valid_tracks
