-- The four flat tables after the row rules: short rows and rows with an
-- empty last field drop, fields are trimmed of characters up to U+0020 and
-- integer fields must be a sign and digits within 32 bits.
trimmed_playlists AS (
  SELECT regexp_replace(pid, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS pid,
         regexp_replace(playlist_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS playlist_name,
         regexp_replace(num_followers, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS num_followers
  FROM flat_playlists
  WHERE pid IS NOT NULL AND playlist_name IS NOT NULL AND num_followers IS NOT NULL
    AND num_followers <> ''
),
valid_playlists AS (
  SELECT pid, playlist_name, CAST(num_followers AS INTEGER) AS num_followers
  FROM trimmed_playlists
  WHERE regexp_full_match(num_followers, '[+-]?[0-9]+') AND TRY_CAST(num_followers AS INTEGER) IS NOT NULL
),
trimmed_tracks AS (
  SELECT regexp_replace(track_uri, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS track_uri,
         regexp_replace(track_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS track_name,
         regexp_replace(duration_ms, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS duration_ms,
         regexp_replace(artist_uri, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS artist_uri,
         regexp_replace(album_uri, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS album_uri,
         regexp_replace(album_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS album_name
  FROM flat_tracks
  WHERE track_uri IS NOT NULL AND track_name IS NOT NULL AND duration_ms IS NOT NULL
    AND artist_uri IS NOT NULL AND album_uri IS NOT NULL AND album_name IS NOT NULL
    AND album_name <> ''
),
valid_tracks AS (
  SELECT track_uri, track_name, CAST(duration_ms AS INTEGER) AS duration_ms, artist_uri,
         album_uri, album_name
  FROM trimmed_tracks
  WHERE regexp_full_match(duration_ms, '[+-]?[0-9]+') AND TRY_CAST(duration_ms AS INTEGER) IS NOT NULL
),
valid_artists AS (
  SELECT regexp_replace(artist_uri, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS artist_uri,
         regexp_replace(artist_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS artist_name
  FROM flat_artists
  WHERE artist_uri IS NOT NULL AND artist_name IS NOT NULL AND artist_name <> ''
),
trimmed_entries AS (
  SELECT regexp_replace(pid, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS pid,
         regexp_replace(track_uri, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS track_uri,
         regexp_replace(pos, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS pos
  FROM flat_entries
  WHERE pid IS NOT NULL AND track_uri IS NOT NULL AND pos IS NOT NULL AND pos <> ''
),
valid_entries AS (
  SELECT pid, track_uri, CAST(pos AS INTEGER) AS pos
  FROM trimmed_entries
  WHERE regexp_full_match(pos, '[+-]?[0-9]+') AND TRY_CAST(pos AS INTEGER) IS NOT NULL
)
