SELECT DISTINCT * FROM valid_tracks
