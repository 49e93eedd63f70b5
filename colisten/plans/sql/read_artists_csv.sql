SELECT * FROM valid_artists
