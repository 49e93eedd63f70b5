WITH told AS (
  SELECT pid, modified_at, name, num_followers, CAST(len(tracks) AS INTEGER) AS num_tracks,
         list_distinct(list_transform(tracks, lambda t: t.track_uri)) AS uris
  FROM slice_playlists
  QUALIFY ROW_NUMBER() OVER (PARTITION BY pid, modified_at ORDER BY slice_file) = 1
), versions AS (
  SELECT *, ROW_NUMBER() OVER w AS version, LEAD(modified_at) OVER w AS valid_to,
         COALESCE(LAG(uris) OVER w, []) AS before
  FROM told WINDOW w AS (PARTITION BY pid ORDER BY modified_at)
)
SELECT pid, version, modified_at AS valid_from, valid_to, name, num_followers, num_tracks,
       len(list_filter(uris, lambda u: NOT list_contains(before, u))) AS tracks_added,
       len(list_filter(before, lambda u: NOT list_contains(uris, u))) AS tracks_removed
FROM versions
