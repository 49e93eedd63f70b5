-- Entries with track and artist attributes by two inner joins.
SELECT e.pid, e.pos, e.track_uri, t.track_name, t.duration_ms, t.artist_uri, t.album_uri,
       t.album_name, a.artist_name
FROM valid_entries e
JOIN valid_tracks t ON e.track_uri = t.track_uri
JOIN valid_artists a ON t.artist_uri = a.artist_uri
