-- Valid entries numbered by numeric pid (non-integers last, by text), pos, track.
SELECT ROW_NUMBER() OVER (ORDER BY TRY_CAST(pid AS BIGINT) IS NULL, TRY_CAST(pid AS BIGINT),
                          CASE WHEN TRY_CAST(pid AS BIGINT) IS NULL THEN pid END, pos, track_uri, pid)
         AS seq, pid, track_uri, pos
FROM valid_entries
