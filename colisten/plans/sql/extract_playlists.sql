SELECT CAST(pid AS VARCHAR) AS pid, name AS playlist_name, num_followers FROM slice_playlists
