-- Other entries of the anchor's playlists, each once.
SELECT o.pid, o.track_uri FROM valid_entries o
WHERE o.track_uri <> 'catalog:track:FR8Mwf2IBvLJJDBW8NSYL2'
  AND o.pid IN (SELECT pid FROM valid_entries WHERE track_uri = 'catalog:track:FR8Mwf2IBvLJJDBW8NSYL2')
