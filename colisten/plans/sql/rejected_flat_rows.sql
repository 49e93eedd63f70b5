-- Flat rows the row rules drop, untrimmed, with the reason.
WITH p AS (
  SELECT 'playlists' AS table_name, pid AS f1, playlist_name AS f2, num_followers AS f3,
         NULL::VARCHAR AS f4, NULL::VARCHAR AS f5, NULL::VARCHAR AS f6,
         CASE WHEN pid IS NULL OR playlist_name IS NULL OR num_followers IS NULL OR num_followers = '' THEN 'short'
              WHEN NOT regexp_full_match(regexp_replace(num_followers, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+')
                   OR TRY_CAST(regexp_replace(num_followers, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) IS NULL THEN 'bad_int'
         END AS reason
  FROM flat_playlists
), t AS (
  SELECT 'tracks', track_uri, track_name, duration_ms, artist_uri, album_uri, album_name,
         CASE WHEN track_uri IS NULL OR track_name IS NULL OR duration_ms IS NULL OR artist_uri IS NULL
                   OR album_uri IS NULL OR album_name IS NULL OR album_name = '' THEN 'short'
              WHEN NOT regexp_full_match(regexp_replace(duration_ms, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+')
                   OR TRY_CAST(regexp_replace(duration_ms, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) IS NULL THEN 'bad_int'
         END
  FROM flat_tracks
), a AS (
  SELECT 'artists', artist_uri, artist_name, NULL, NULL, NULL, NULL,
         CASE WHEN artist_uri IS NULL OR artist_name IS NULL OR artist_name = '' THEN 'short' END
  FROM flat_artists
), e AS (
  SELECT 'entries', pid, track_uri, pos, NULL, NULL, NULL,
         CASE WHEN pid IS NULL OR track_uri IS NULL OR pos IS NULL OR pos = '' THEN 'short'
              WHEN NOT regexp_full_match(regexp_replace(pos, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+')
                   OR TRY_CAST(regexp_replace(pos, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) IS NULL THEN 'bad_int'
         END
  FROM flat_entries
)
SELECT * FROM (SELECT * FROM p UNION ALL SELECT * FROM t UNION ALL SELECT * FROM a UNION ALL SELECT * FROM e)
WHERE reason IS NOT NULL
