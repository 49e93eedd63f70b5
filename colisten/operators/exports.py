"""Checks and merges on the nested export rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LATEST_COLUMNS = ["pid", "name", "num_followers", "modified_at", "num_tracks", "slice_file"]


def slice_file_stats(rows: DataFrame) -> DataFrame:
    """Per slice file: playlists, entries, empty playlists and the pid range."""
    return rows.groupBy("slice_file").agg(
        F.count(F.lit(1)).alias("playlists"),
        F.sum(F.size("tracks")).cast("long").alias("entries"),
        F.count_if(F.size("tracks") == 0).alias("empty_playlists"),
        F.min("pid").cast("long").alias("min_pid"),
        F.max("pid").cast("long").alias("max_pid"))


def slice_pos_mismatches(rows: DataFrame) -> DataFrame:
    """Track elements whose own ``pos`` differs from their array index."""
    elements = rows.select("slice_file", "pid", F.posexplode("tracks").alias("idx", "t"))
    return (elements.where(~F.col("t.pos").eqNullSafe(F.col("idx")))
            .select("slice_file", F.col("pid").cast("long").alias("pid"),
                    F.col("idx").cast("int").alias("idx"), F.col("t.pos").alias("pos"),
                    F.col("t.track_uri").alias("track_uri")))


def duplicate_playlists(rows: DataFrame) -> DataFrame:
    """Pids in two or more rows, with rows, distinct files and distinct versions.

    A version is the exact content (name, followers, modification time and
    the whole tracks array).  Each level is an aggregation with map-side
    combining, so a pid copied very many times never gathers in one task.
    """
    per_version = (rows.groupBy("pid", "name", "num_followers", "modified_at", "tracks")
                   .agg(F.count(F.lit(1)).alias("_n")))
    versions = per_version.groupBy("pid").agg(F.count(F.lit(1)).alias("versions"),
                                              F.sum("_n").alias("rows"))
    files = (rows.select("pid", "slice_file").distinct().groupBy("pid")
             .agg(F.count(F.lit(1)).alias("files")))
    return (versions.where(F.col("rows") >= 2).join(files, "pid")
            .select(F.col("pid").cast("long").alias("pid"), F.col("rows").cast("long").alias("rows"),
                    "files", "versions"))


def latest_versions(rows: DataFrame) -> DataFrame:
    """One row per pid: the greatest ``modified_at`` wins, ties to the
    smallest ``slice_file``.

    Expressed as a ``min`` over a struct whose first field orders the
    newest version first, so partial aggregation keeps one candidate per pid per task
    before the shuffle, however many versions one pid has.
    """
    shaped = rows.select("pid", "name", "num_followers", "modified_at", "slice_file",
                         (F.col("num_tracks") if "num_tracks" in rows.columns
                          else F.size("tracks").cast("int")).alias("num_tracks"))
    # The interval from the modification time up to a far future point: the
    # newest version has the smallest one.  Plain subtraction knows no time
    # zone, so a clock change can't merge or reorder two versions.
    until_end = F.expr("TIMESTAMP_NTZ'9999-12-31 00:00:00' - modified_at")
    best = shaped.groupBy("pid").agg(F.min(F.struct(
        until_end.alias("age"),
        F.col("slice_file"), F.col("name"), F.col("num_followers"), F.col("modified_at"),
        F.col("num_tracks"))).alias("w"))
    return best.select(F.col("pid").cast("long").alias("pid"), "w.name", "w.num_followers",
                       "w.modified_at", "w.num_tracks", "w.slice_file")


def merge_latest(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``current`` keyed by pid: a newer version
    replaces the stored row, an older one arriving late never does."""
    fresh = latest_versions(updates)
    if current is None:
        return fresh
    return latest_versions(current.select(*LATEST_COLUMNS).unionByName(fresh))


def playlist_history(rows: DataFrame) -> DataFrame:
    """One row per version of each playlist, with the period it was valid for.

    Rows that share pid and modification time are one version, told by the
    smallest ``slice_file``.  ``tracks_added`` and ``tracks_removed`` count
    distinct track URIs against the version before, so a version that arrives
    late simply takes its place in time.
    """
    uris = F.array_distinct(F.filter(F.col("tracks.track_uri"), lambda uri: uri.isNotNull()))
    told = F.struct("slice_file", "name", "num_followers", F.size("tracks").alias("num_tracks"), uris.alias("uris"))
    versions = rows.groupBy("pid", "modified_at").agg(F.min(told).alias("v"))
    w = Window.partitionBy("pid").orderBy("modified_at")
    before = F.coalesce(F.lag("v.uris").over(w), F.array().cast("array<string>"))
    return (versions.withColumn("before", before)
            .select("pid", F.row_number().over(w).alias("version"), F.col("modified_at").alias("valid_from"),
                    F.lead("modified_at").over(w).alias("valid_to"), "v.name", "v.num_followers", "v.num_tracks",
                    F.size(F.array_except("v.uris", "before")).cast("long").alias("tracks_added"),
                    F.size(F.array_except("before", "v.uris")).cast("long").alias("tracks_removed")))


def playlists_as_of(rows: DataFrame, dates: list[str]) -> DataFrame:
    """``(as_of, pid, modified_at, name, num_followers, num_tracks)`` for each date and playlist that had begun.

    A version holds from its ``modified_at`` until the playlist's next one; rows
    that share both are told by the smallest ``slice_file``.  Each version is
    first seen on one date, and each playlist keeps the newest per date seen on.
    That leaves at most one row per playlist and date, which is good until the
    next one's date.
    """
    kind = rows.schema["modified_at"].dataType
    asked = F.array_sort(F.array_distinct(F.array(*[F.lit(date).cast(kind) for date in dates])))
    seen_on = F.size(F.filter(asked, lambda date: date < F.col("modified_at"))) + 1
    told = F.struct("name", "num_followers", F.size("tracks").alias("num_tracks"))
    age = F.lit("9999-12-31").cast("timestamp_ntz") - F.col("modified_at").cast("timestamp_ntz")
    newest = (rows.select("pid", "modified_at", "slice_file", told.alias("told"), age.alias("age"), seen_on.alias("first"))
              .where(F.col("first") <= F.size(asked))
              .groupBy("pid", "first").agg(F.min(F.struct("age", "slice_file", "modified_at", "told")).alias("v")))
    following = F.lead("first").over(Window.partitionBy("pid").orderBy("first"))
    held = newest.withColumn("last", F.coalesce(following - 1, F.size(asked)))
    return held.select(F.explode(F.slice(asked, F.col("first"), F.col("last") - F.col("first") + 1)).alias("as_of"),
                       "pid", "v.modified_at", "v.told.*")
