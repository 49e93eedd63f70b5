"""Jobs on the tracks-per-artist measure and per-entity summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colisten.operators import artists as ops
from colisten.sources import flat, sinks
from colisten.sources import tables as tb


def enrich_entries(spark: SparkSession, root: str) -> DataFrame:
    """Every valid entry with its track and artist attributes (fan-out joins)."""
    return ops.enrich_entries(tb.valid_entries(spark, root), tb.valid_tracks(spark, root),
                              tb.valid_artists(spark, root))


def lookup_artists(spark: SparkSession, root: str) -> DataFrame:
    """One existing artist per valid entry, never fanned out."""
    return ops.lookup_artists(tb.valid_entries(spark, root), tb.valid_tracks(spark, root),
                              tb.valid_artists(spark, root))


def artist_track_counts(spark: SparkSession, root: str) -> DataFrame:
    """Join-resolved entries per (pid, artist_uri)."""
    return ops.artist_track_counts(tb.valid_entries(spark, root), tb.valid_tracks(spark, root),
                                   tb.valid_artists(spark, root))


def playlist_tracks_per_artist(spark: SparkSession, root: str) -> DataFrame:
    """Per playlist: matched entries per distinct artist."""
    return ops.playlist_tracks_per_artist(artist_track_counts(spark, root))


def avg_tracks_per_artist(spark: SparkSession, root: str, resolve: str = "join") -> DataFrame:
    """The flagship average over the stored flat tables."""
    return ops.avg_tracks_per_artist(tb.valid_entries(spark, root), tb.valid_tracks(spark, root),
                                     tb.valid_artists(spark, root), resolve=resolve)


def avg_tracks_per_artist_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The flagship average with one existing artist per track."""
    return avg_tracks_per_artist(spark, root, resolve="lookup")


def avg_tracks_per_artist_csv(spark: SparkSession, entries_csv: str, tracks_csv: str,
                              artists_csv: str, out: str, resolve: str = "join") -> DataFrame:
    """The average as a batch job over headerless CSV tables.

    Reads the three tables under the row rules, writes the one-row result as
    a headerless CSV (overwriting ``out``) and returns the written result.
    When nothing matches, the line reads ``NULL`` and the result is null.
    """
    result = ops.avg_tracks_per_artist(flat.read_entries_csv(spark, entries_csv),
                                       flat.read_tracks_csv(spark, tracks_csv),
                                       flat.read_artists_csv(spark, artists_csv), resolve=resolve)
    sinks.write_csv(result, out, single_file=True, null_value="NULL")
    return spark.read.schema("result double").option("nullValue", "NULL").csv(out)


def avg_tracks_per_album(spark: SparkSession, root: str) -> DataFrame:
    """The average at album level, albums resolved by join."""
    return ops.avg_tracks_per_album(tb.valid_entries(spark, root), tb.valid_tracks(spark, root))


def sampled_avg_tracks_per_artist(spark: SparkSession, root: str, fraction: float = 0.1,
                                  seed: int = 17) -> DataFrame:
    """The average estimated on a hash sample of whole playlists."""
    return ops.sampled_avg_tracks_per_artist(tb.valid_entries(spark, root),
                                             tb.valid_tracks(spark, root),
                                             tb.valid_artists(spark, root), fraction, seed)


def artist_reach(spark: SparkSession, root: str) -> DataFrame:
    """Per resolved artist: playlists reached, entries and distinct tracks."""
    entries = tb.valid_entries(spark, root)
    resolved = ops.resolve_artists(tb.valid_tracks(spark, root), tb.valid_artists(spark, root))
    per_track = (ops.entry_multiplicity(entries).join(resolved, "track_uri"))
    # Distinct pids per artist: collapse to (artist, pid) first so the
    # distinct count never holds a hot artist's rows in one task.
    playlists = (per_track.select("artist_uri", "pid").distinct()
                 .groupBy("artist_uri").agg(F.count(F.lit(1)).alias("playlists")))
    counts = per_track.groupBy("artist_uri").agg(
        F.sum("m").alias("entries"), F.countDistinct("track_uri").alias("tracks"))
    return counts.join(playlists, "artist_uri").select("artist_uri", "playlists", "entries", "tracks")


def playlist_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per playlist: entries, distinct tracks, repeats, distinct resolved artists."""
    entries = tb.valid_entries(spark, root)
    m = ops.entry_multiplicity(entries)
    resolved = ops.resolve_artists(tb.valid_tracks(spark, root), tb.valid_artists(spark, root))
    with_artist = m.join(resolved, "track_uri", "left")
    return (with_artist.groupBy("pid")
            .agg(F.sum("m").alias("entries"), F.count(F.lit(1)).alias("tracks"),
                 F.countDistinct("artist_uri").alias("artists"))
            .select("pid", "entries", "tracks", (F.col("entries") - F.col("tracks")).alias("repeats"),
                    "artists"))
