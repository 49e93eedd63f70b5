-- Join-resolved entries per playlist and artist.
SELECT e.pid, t.artist_uri, COUNT(*) AS count
FROM valid_entries e
JOIN valid_tracks t ON e.track_uri = t.track_uri
JOIN valid_artists a ON t.artist_uri = a.artist_uri
GROUP BY e.pid, t.artist_uri
