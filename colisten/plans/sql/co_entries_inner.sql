-- Other entries of the anchor's playlists, once per anchor row.
SELECT o.pid, o.track_uri
FROM valid_entries a JOIN valid_entries o ON a.pid = o.pid
WHERE a.track_uri = 'catalog:track:FR8Mwf2IBvLJJDBW8NSYL2' AND o.track_uri <> 'catalog:track:FR8Mwf2IBvLJJDBW8NSYL2'
