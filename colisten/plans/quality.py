"""Jobs that read, clean and validate the flat tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from colisten.operators import canonical, cleaning, names
from colisten.session import remove_materialized, scratch_path
from colisten.sources import flat, sinks
from colisten.sources import tables as tb


def read_playlists_csv(spark: SparkSession, root: str) -> DataFrame:
    """Valid playlists rows of the stored flat table."""
    return tb.valid_playlists(spark, root)


def read_tracks_csv(spark: SparkSession, root: str) -> DataFrame:
    """Valid tracks rows of the stored flat table."""
    return tb.valid_tracks(spark, root)


def read_artists_csv(spark: SparkSession, root: str) -> DataFrame:
    """Valid artists rows of the stored flat table."""
    return tb.valid_artists(spark, root)


def read_entries_csv(spark: SparkSession, root: str) -> DataFrame:
    """Valid entries of the stored flat table."""
    return tb.valid_entries(spark, root)


def rejected_flat_rows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every stored flat row the row rules drop, with table and reason.

    The clean tables are written to ``<out>/<kind>`` and the rejected rows
    to ``<out>/quarantine`` beside them (Parquet, so text stays exact);
    ``out`` defaults to a fresh folder below the checkpoint root.
    """
    out = out or scratch_path(spark, "flat-tables")
    parts = []
    for kind in ("playlists", "tracks", "artists", "entries"):
        fields = tb.flat_fields(spark, root, kind)
        flat.apply_row_rules(fields, flat.KINDS[kind]).write.mode("overwrite").parquet(f"{out}/{kind}")
        parts.append(flat.rejected_rows(fields, flat.KINDS[kind]))
    rejected = reduce(DataFrame.unionByName, parts)
    rejected.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def quarantine_flat_csv(spark: SparkSession, csv_paths: dict[str, str], out: str) -> DataFrame:
    """Split headerless CSV tables into clean tables and a quarantine.

    ``csv_paths`` maps ``playlists``/``tracks``/``artists``/``entries`` to
    CSV locations.  Clean rows go to ``<out>/<kind>`` and rejected rows,
    with their reason, to ``<out>/quarantine``; returns the quarantine.
    """
    rejected = []
    for kind, path in csv_paths.items():
        fields = flat.read_fields_csv(spark, path, flat.KINDS[kind])
        sinks.write_csv(flat.apply_row_rules(fields, flat.KINDS[kind]), f"{out}/{kind}")
        rejected.append(flat.rejected_rows(fields, flat.KINDS[kind]))
    sinks.write_csv(reduce(DataFrame.unionByName, rejected), f"{out}/quarantine")
    return (spark.read.schema("table_name string, f1 string, f2 string, f3 string, f4 string, "
                              "f5 string, f6 string, reason string")
            .options(**flat.CSV_READ_OPTIONS).csv(f"{out}/quarantine"))


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """Keys referenced by valid rows that no valid row defines."""
    entries = tb.valid_entries(spark, root)
    tracks = tb.valid_tracks(spark, root)
    return (cleaning.orphans(entries, "track_uri", tracks, "track_uri", "entry_track")
            .unionByName(cleaning.orphans(entries, "pid", tb.valid_playlists(spark, root), "pid",
                                          "entry_playlist"))
            .unionByName(cleaning.orphans(tracks, "artist_uri", tb.valid_artists(spark, root),
                                          "artist_uri", "track_artist")))


def conflicting_keys(spark: SparkSession, root: str) -> DataFrame:
    """Track and artist URIs with more than one distinct valid row."""
    return (cleaning.conflicting_keys(tb.valid_tracks(spark, root), "track", "track_uri")
            .unionByName(cleaning.conflicting_keys(tb.valid_artists(spark, root), "artist",
                                                   "artist_uri")))


def dedupe_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct whole rows of the valid tracks table."""
    return cleaning.dedupe_rows(tb.valid_tracks(spark, root))


def replace_commas(spark: SparkSession, root: str) -> DataFrame:
    """Valid tracks rows with commas in track and album names turned into full stops."""
    return cleaning.replace_commas(tb.valid_tracks(spark, root), ["track_name", "album_name"])


def sort_by_name(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Distinct valid artists in export order (name, then URI), numbered,
    and written as one headerless CSV file in that order."""
    numbered = cleaning.sort_by_name(cleaning.dedupe_rows(tb.valid_artists(spark, root)),
                                     "artist_name", "artist_uri")
    export_sorted_csv(numbered, out or scratch_path(spark, "artists-sorted"))
    return numbered


def sort_by_pid(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Valid entries in export order (numeric pid, pos, track), numbered,
    and written as one headerless CSV file in that order."""
    numbered = cleaning.sort_by_pid(tb.valid_entries(spark, root), ["pos", "track_uri"]).select(
        "seq", "pid", "track_uri", "pos")
    export_sorted_csv(numbered, out or scratch_path(spark, "entries-sorted"))
    return numbered


def export_sorted_csv(df: DataFrame, out: str) -> None:
    """Write an already numbered export as one headerless CSV file in ``seq`` order."""
    pieces = sinks.write_joined_csv(df.orderBy("seq").drop("seq"), out)
    remove_materialized(df.sparkSession, pieces)


def duplicate_track_names(spark: SparkSession, root: str) -> DataFrame:
    """Track URIs whose names match after Unicode, case and space normalisation."""
    return cleaning.duplicate_names(tb.valid_tracks(spark, root))


def canonical_tracks(spark: SparkSession, root: str) -> DataFrame:
    """One row per track of the export and the flat table, chosen by vote."""
    return canonical.canonical_tracks(tb.load(spark, root, "slice_playlists"), tb.valid_tracks(spark, root))


def similar_artist_names(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """Pairs of nearly equal artist names, with the URIs that have them."""
    return names.similar_artist_names(tb.valid_artists(spark, root), threshold)
