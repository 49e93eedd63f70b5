SELECT * FROM valid_entries
