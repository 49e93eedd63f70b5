"""Small hand-made libraries with known answers.

The library below is made up for the tests: five tracks by three artists
and six playlists, some of which repeat tracks so that the three
co-occurrence scores disagree.
"""

from __future__ import annotations

TRACKS = [
    ("t1", "One", "100", "a1", "b1", "First"),
    ("t2", "Two", "200", "a1", "b1", "First"),
    ("t3", "Three", "300", "a2", "b2", "Second"),
    ("t4", "Four", "400", "a3", "b3", "Third"),
    ("t5", "Five", "500", "a2", "b2", "Second"),
]
ARTISTS = [("a1", "Ann"), ("a2", "Bo, Jr"), ("a3", "Cy")]
PLAYLISTS = [
    ("1", "repeats", "1", ["t1", "t1", "t1", "t2", "t2"]),
    ("2", "mixed", "2", ["t1", "t3", "t3", "t3", "t4"]),
    ("3", "duo", "3", ["t1", "t4"]),
    ("4", "empty", "4", []),
    ("5", "solo", "5", ["t5"]),
    ("10", "late, night", "6", ["t2", "t3"]),
]


def entry_rows(playlists=PLAYLISTS):
    return [(pid, t, str(i)) for pid, _, _, tracks in playlists for i, t in enumerate(tracks)]


def playlist_rows(playlists=PLAYLISTS):
    return [(pid, name, followers) for pid, name, followers, _ in playlists]


def fields_df(spark, rows, columns):
    """A table of text fields, one row per CSV line."""
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))


def library(spark, tracks=TRACKS, artists=ARTISTS, playlists=PLAYLISTS):
    """Clean entries, tracks and artists DataFrames of the library."""
    from colisten.schemas import ARTIST_FIELDS, ENTRY_FIELDS, TRACK_FIELDS
    from colisten.sources import flat

    entries = flat.clean_entries(fields_df(spark, entry_rows(playlists), ENTRY_FIELDS))
    tracks_df = flat.clean_tracks(fields_df(spark, list(tracks), TRACK_FIELDS))
    artists_df = flat.clean_artists(fields_df(spark, list(artists), ARTIST_FIELDS))
    return entries, tracks_df, artists_df
