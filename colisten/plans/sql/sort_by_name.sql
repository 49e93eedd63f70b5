-- Distinct valid artists numbered by name, then URI, in code point order.
d AS (SELECT DISTINCT artist_uri, artist_name FROM valid_artists)
SELECT ROW_NUMBER() OVER (ORDER BY artist_name, artist_uri) AS seq, artist_uri, artist_name FROM d
