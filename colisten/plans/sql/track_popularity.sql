SELECT track_uri, COUNT(*) AS entries, COUNT(DISTINCT pid) AS playlists FROM valid_entries GROUP BY track_uri
