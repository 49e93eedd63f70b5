-- Distinct playlists holding the anchor track.
SELECT DISTINCT pid FROM valid_entries WHERE track_uri = 'catalog:track:FR8Mwf2IBvLJJDBW8NSYL2'
