-- Every stored line; a missing field before a filled one is empty.
SELECT 'playlists' AS table_name, CASE WHEN COALESCE(playlist_name, num_followers, NULL) IS NULL THEN pid ELSE COALESCE(pid, '') END AS f1,
       CASE WHEN COALESCE(num_followers, NULL) IS NULL THEN playlist_name ELSE COALESCE(playlist_name, '') END AS f2,
       num_followers AS f3,
       NULL AS f4,
       NULL AS f5,
       NULL AS f6
FROM flat_playlists
UNION ALL
SELECT 'tracks' AS table_name, CASE WHEN COALESCE(track_name, duration_ms, artist_uri, album_uri, album_name, NULL) IS NULL THEN track_uri ELSE COALESCE(track_uri, '') END AS f1,
       CASE WHEN COALESCE(duration_ms, artist_uri, album_uri, album_name, NULL) IS NULL THEN track_name ELSE COALESCE(track_name, '') END AS f2,
       CASE WHEN COALESCE(artist_uri, album_uri, album_name, NULL) IS NULL THEN duration_ms ELSE COALESCE(duration_ms, '') END AS f3,
       CASE WHEN COALESCE(album_uri, album_name, NULL) IS NULL THEN artist_uri ELSE COALESCE(artist_uri, '') END AS f4,
       CASE WHEN COALESCE(album_name, NULL) IS NULL THEN album_uri ELSE COALESCE(album_uri, '') END AS f5,
       album_name AS f6
FROM flat_tracks
UNION ALL
SELECT 'artists' AS table_name, CASE WHEN COALESCE(artist_name, NULL) IS NULL THEN artist_uri ELSE COALESCE(artist_uri, '') END AS f1,
       artist_name AS f2,
       NULL AS f3,
       NULL AS f4,
       NULL AS f5,
       NULL AS f6
FROM flat_artists
UNION ALL
SELECT 'entries' AS table_name, CASE WHEN COALESCE(track_uri, pos, NULL) IS NULL THEN pid ELSE COALESCE(pid, '') END AS f1,
       CASE WHEN COALESCE(pos, NULL) IS NULL THEN track_uri ELSE COALESCE(track_uri, '') END AS f2,
       pos AS f3,
       NULL AS f4,
       NULL AS f5,
       NULL AS f6
FROM flat_entries
