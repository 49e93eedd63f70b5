SELECT slice_file, CAST(pid AS VARCHAR) AS pid, name, num_followers,
       list_transform(tracks, lambda t: {'track_uri': t.track_uri, 'track_name': t.track_name,
                                    'duration_ms': t.duration_ms, 'artist_uri': t.artist_uri,
                                    'artist_name': t.artist_name, 'album_uri': t.album_uri,
                                    'album_name': t.album_name}) AS tracks
FROM slice_playlists
