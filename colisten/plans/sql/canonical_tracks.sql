-- One row per track: the combination of attributes that most rows and elements have.
elements AS (
  SELECT regexp_replace(t.track_uri, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS track_uri,
         regexp_replace(t.track_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS track_name, t.duration_ms,
         regexp_replace(t.artist_uri, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS artist_uri,
         regexp_replace(t.album_uri, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS album_uri,
         regexp_replace(t.album_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS album_name
  FROM (SELECT unnest(tracks) AS t FROM slice_playlists)
), votes AS (
  SELECT track_uri, track_name, duration_ms, artist_uri, album_uri, album_name, count(*) AS votes
  FROM (SELECT * FROM valid_tracks UNION ALL SELECT * FROM elements)
  WHERE track_uri IS NOT NULL AND track_name IS NOT NULL AND duration_ms IS NOT NULL
    AND artist_uri IS NOT NULL AND album_uri IS NOT NULL AND album_name IS NOT NULL
  GROUP BY ALL
), ranked AS (
  SELECT *, count(*) OVER (PARTITION BY track_uri) AS variants,
         row_number() OVER (PARTITION BY track_uri ORDER BY track_name = '' OR album_name = '', votes DESC,
                            track_name, duration_ms, artist_uri, album_uri, album_name) AS place
  FROM votes
)
SELECT track_uri, track_name, duration_ms, artist_uri, album_uri, album_name, votes, variants FROM ranked WHERE place = 1
