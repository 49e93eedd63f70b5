-- Keys referenced by valid rows that no valid row defines.
SELECT 'entry_track' AS kind, track_uri AS missing_key, COUNT(*) AS rows FROM valid_entries
WHERE track_uri NOT IN (SELECT track_uri FROM valid_tracks) GROUP BY track_uri
UNION ALL
SELECT 'entry_playlist', pid, COUNT(*) FROM valid_entries
WHERE pid NOT IN (SELECT pid FROM valid_playlists) GROUP BY pid
UNION ALL
SELECT 'track_artist', artist_uri, COUNT(*) FROM valid_tracks
WHERE artist_uri NOT IN (SELECT artist_uri FROM valid_artists) GROUP BY artist_uri
