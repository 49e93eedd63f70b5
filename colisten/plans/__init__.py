"""End-to-end jobs over a library folder.

Every job takes the session and the folder that holds the library's stored
tables (``flat_entries``, ``flat_tracks``, ``slice_playlists``,
``log_lines`` and the others, as Parquet) and returns a lazy DataFrame;
nothing runs until the caller acts on it.
"""
