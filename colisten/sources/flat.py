"""Flat playlist-library tables and their row rules.

A flat table is a headerless CSV file whose lines hold the fields of one
playlist, track, artist or playlist entry.  The same rules clean every
table, whether its fields come from a CSV scan or from a table that already
stores each line's fields as text:

* a row whose field is missing (a short line) or whose last field is exactly
  ``''`` is dropped, so a track without an album name is lost;
* every field is trimmed of characters up to U+0020;
* an integer field must be an optional sign and digits within 32 bits,
  otherwise the row is dropped (this also drops the header lines, except in
  the artists table, which has no integer field);
* extra fields beyond the table's width are ignored, case and Unicode are
  left untouched and an empty middle field stays ``''``.

The rules are plain column expressions, so the scan, the filter and the
casts fuse into one code-generated stage.  Filters on the clean columns run in
that stage; only filters on the stored fields reach the scan.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from colisten import schemas
from colisten.functions.text import int32_or_null, trim_control


@dataclass(frozen=True)
class FlatKind:
    """The layout of one flat table."""

    name: str
    fields: list[str]
    ints: list[str]


PLAYLISTS = FlatKind("playlists", schemas.PLAYLIST_FIELDS, schemas.PLAYLIST_INTS)
TRACKS = FlatKind("tracks", schemas.TRACK_FIELDS, schemas.TRACK_INTS)
ARTISTS = FlatKind("artists", schemas.ARTIST_FIELDS, [])
ENTRIES = FlatKind("entries", schemas.ENTRY_FIELDS, schemas.ENTRY_INTS)
KINDS = {k.name: k for k in (PLAYLISTS, TRACKS, ARTISTS, ENTRIES)}


def _is_short(kind: FlatKind) -> Column:
    """True when a field is missing or the last field is exactly ''."""
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in kind.fields])
    return missing | (F.col(kind.fields[-1]) == "")


def _typed(kind: FlatKind) -> list[Column]:
    out = []
    for c in kind.fields:
        trimmed = trim_control(c)
        out.append((int32_or_null(trimmed) if c in kind.ints else trimmed).alias(c))
    return out


def apply_row_rules(fields: DataFrame, kind: FlatKind) -> DataFrame:
    """Keep the rows of a field table that pass the row rules, trimmed and typed."""
    typed = fields.where(~_is_short(kind)).select(*_typed(kind))
    if kind.ints:
        typed = typed.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in kind.ints]))
    return typed


def rejected_rows(fields: DataFrame, kind: FlatKind) -> DataFrame:
    """The rows the row rules drop, untrimmed, with the reason.

    ``reason`` is ``short`` for a missing field or an empty last field, else
    ``bad_int`` for an integer field that does not parse after trimming.
    Together with :func:`apply_row_rules` it accounts for every input row.
    """
    bad_int = reduce(lambda a, b: a | b,
                     [int32_or_null(trim_control(c)).isNull() for c in kind.ints],
                     F.lit(False))
    reason = F.when(_is_short(kind), F.lit("short")).when(bad_int, F.lit("bad_int"))
    padded = [F.col(c).alias(f"f{i + 1}") for i, c in enumerate(kind.fields)]
    padded += [F.lit(None).cast("string").alias(f"f{i}") for i in range(len(kind.fields) + 1, 7)]
    return (fields.select(F.lit(kind.name).alias("table_name"), *padded, reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def clean_playlists(fields: DataFrame) -> DataFrame:
    """Valid playlists rows: pid, playlist_name, num_followers int."""
    return apply_row_rules(fields, PLAYLISTS)


def clean_tracks(fields: DataFrame) -> DataFrame:
    """Valid tracks rows with an integer duration_ms."""
    return apply_row_rules(fields, TRACKS)


def clean_artists(fields: DataFrame) -> DataFrame:
    """Valid artists rows: artist_uri, artist_name, both trimmed text."""
    return apply_row_rules(fields, ARTISTS)


def clean_entries(fields: DataFrame) -> DataFrame:
    """Valid playlist entries: pid, track_uri, pos int."""
    return apply_row_rules(fields, ENTRIES)


# CSV options that keep each field exactly as written: blanks around values
# survive, quoted fields unquote (a doubled quote is a literal quote), and a
# quoted empty field reads as ''.  The null marker is a string no field holds
# (control characters around a name), so only an unquoted empty field or a
# short line yields NULL.
CSV_READ_OPTIONS = {
    "header": "false",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "\u0000\u0001colisten-null\u0001\u0000",
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "false",
    "encoding": "UTF-8",
}


def read_fields_csv(spark: SparkSession, path: str | list[str], kind: FlatKind) -> DataFrame:
    """Scan headerless CSV lines into the table's text fields.

    The CSV reader gives NULL both for a short line's missing fields and for
    an unquoted empty field.  A short line always lacks its last field, so a
    row whose last field is present only has empty fields in the middle;
    those become ``''``.  Rows lacking the last field keep their NULLs and the
    row rules drop them.
    """
    raw = (spark.read.schema(schemas.text_schema(kind.fields))
           .options(**CSV_READ_OPTIONS).csv(path))
    last = F.col(kind.fields[-1])
    return raw.select(*[
        (F.col(c) if c == kind.fields[-1]
         else F.when(last.isNotNull(), F.coalesce(F.col(c), F.lit(""))).otherwise(F.col(c))).alias(c)
        for c in kind.fields
    ])


def read_playlists_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Typed scan of playlists CSV files under the row rules."""
    return clean_playlists(read_fields_csv(spark, path, PLAYLISTS))


def read_tracks_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Typed scan of tracks CSV files under the row rules."""
    return clean_tracks(read_fields_csv(spark, path, TRACKS))


def read_artists_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Scan of artists CSV files under the row rules."""
    return clean_artists(read_fields_csv(spark, path, ARTISTS))


def read_entries_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Typed scan of playlist-entry CSV files under the row rules."""
    return clean_entries(read_fields_csv(spark, path, ENTRIES))


def read_csv_parts(spark: SparkSession, path: str | list[str], columns: list[str],
                   header: bool = False) -> DataFrame:
    """Scan staged CSV parts as untyped text; a short row is padded with NULLs.

    Fields may hold line breaks, so each part is read by one task.
    """
    options = {**CSV_READ_OPTIONS, "header": str(header).lower(), "multiLine": "true", "lineSep": "\n"}
    return spark.read.schema(schemas.text_schema(columns)).options(**options).csv(path)
