SELECT * FROM valid_tracks
