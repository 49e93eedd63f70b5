SELECT * FROM valid_playlists
