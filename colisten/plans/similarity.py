"""Jobs on track and artist co-occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colisten.operators import artists as art
from colisten.operators import similarity as ops
from colisten.session import scratch_path
from colisten.sources import flat, sinks
from colisten.sources import tables as tb

# A hit track present throughout the library, used when no anchor is given.
DEFAULT_ANCHOR = "catalog:track:FR8Mwf2IBvLJJDBW8NSYL2"
# An artist present throughout the library, used when no anchor is given.
DEFAULT_ARTIST = "catalog:artist:KPxBJPOVeII8pVeIrpc650"


def playlists_containing(spark: SparkSession, root: str, anchor: str = DEFAULT_ANCHOR) -> DataFrame:
    """Distinct playlists holding the anchor track."""
    return ops.playlists_containing(tb.valid_entries_of(spark, root, anchor), anchor)


def co_entries_inner(spark: SparkSession, root: str, anchor: str = DEFAULT_ANCHOR) -> DataFrame:
    """Other entries of the anchor's playlists, once per anchor row."""
    return ops.co_entries(tb.valid_entries(spark, root), anchor, how="inner")


def co_entries_semi(spark: SparkSession, root: str, anchor: str = DEFAULT_ANCHOR) -> DataFrame:
    """Other entries of the anchor's playlists, each once."""
    return ops.co_entries(tb.valid_entries(spark, root), anchor, how="semi")


def anchor_cooccurrence_scores(spark: SparkSession, root: str,
                               anchor: str = DEFAULT_ANCHOR) -> DataFrame:
    """All three co-occurrence scores of every partner of the anchor."""
    return ops.anchor_scores(tb.valid_entries(spark, root), anchor)


def most_similar_track(spark: SparkSession, root: str, anchor: str = DEFAULT_ANCHOR,
                       count: str = "playlists") -> DataFrame:
    """The anchor's best partner under ``count`` with both names."""
    return ops.most_similar_track(tb.valid_entries(spark, root), tb.valid_tracks(spark, root),
                                  anchor, count)


def most_similar_track_pairs(spark: SparkSession, root: str,
                             anchor: str = DEFAULT_ANCHOR) -> DataFrame:
    """The anchor's best partner by the product of repeat counts."""
    return most_similar_track(spark, root, anchor, "pairs")


def most_similar_track_entries(spark: SparkSession, root: str,
                               anchor: str = DEFAULT_ANCHOR) -> DataFrame:
    """The anchor's best partner by the partner's repeat count."""
    return most_similar_track(spark, root, anchor, "entries")


def most_similar_track_csv(spark: SparkSession, entries_csv: str, tracks_csv: str, out: str,
                           anchor: str = DEFAULT_ANCHOR, count: str = "playlists",
                           text_out: str | None = None) -> DataFrame:
    """The similarity job over headerless CSV tables.

    Writes the result as a headerless CSV (overwriting ``out``) and, when
    ``text_out`` is given, also as ``(a,b,c,d,e)`` text lines; returns the
    written rows.
    """
    result = ops.most_similar_track(flat.read_entries_csv(spark, entries_csv),
                                    flat.read_tracks_csv(spark, tracks_csv), anchor, count)
    sinks.write_csv(result, out, single_file=True)
    written = spark.read.schema(
        "track1 string, track1Name string, track2 string, track2Name string, count bigint"
    ).options(**flat.CSV_READ_OPTIONS).csv(out)
    if text_out is not None:
        sinks.write_text(written, text_out, parens=True)
    return written


def top_similar_tracks(spark: SparkSession, root: str, anchor: str = DEFAULT_ANCHOR,
                       k: int = 10) -> DataFrame:
    """The ``k`` tracks sharing the most distinct playlists with the anchor."""
    return ops.top_similar_tracks(tb.valid_entries(spark, root), anchor, k)


def track_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Every ordered pair of a playlist's entry rows with different tracks."""
    return ops.track_pairs(tb.valid_entries(spark, root))


def pair_counts(spark: SparkSession, root: str) -> DataFrame:
    """The product-of-repeats score of every ordered pair of tracks."""
    return ops.pair_counts(tb.valid_entries(spark, root), "pairs")


def most_similar_for_all(spark: SparkSession, root: str, count: str = "pairs",
                         out: str | None = None) -> DataFrame:
    """Best partner of every track with both names, also written as
    ``a,b,c,d,e`` text lines (to a fresh folder below the checkpoint root
    unless ``out`` is given); returns the written rows."""
    result = ops.most_similar_for_all(tb.valid_entries(spark, root), tb.valid_tracks(spark, root),
                                      count)
    out = out or scratch_path(spark, "similar-for-all")
    result.write.mode("overwrite").parquet(f"{out}/rows")
    written = spark.read.parquet(f"{out}/rows")
    sinks.write_text(written, f"{out}/text", parens=False, single_file=False)
    return written


def most_similar_artist(spark: SparkSession, root: str,
                        anchor: str = DEFAULT_ARTIST) -> DataFrame:
    """The artist sharing the most distinct playlists with the anchor artist."""
    pairs = art.lookup_artists(tb.valid_entries(spark, root), tb.valid_tracks(spark, root),
                               tb.valid_artists(spark, root))
    memberships = pairs.select("pid", F.col("artist_uri").alias("track_uri"))
    scores = ops.cooccurrence_counts(memberships, anchor, "playlists")
    return (ops.top_pair(scores)
            .select(F.col("track1").alias("artist1"), F.col("track2").alias("artist2"), "count"))


def repeated_tracks_in_playlists(spark: SparkSession, root: str) -> DataFrame:
    """(pid, track_uri, times) for tracks listed two or more times in a playlist."""
    return (art.entry_multiplicity(tb.valid_entries(spark, root))
            .where(F.col("m") >= 2).withColumnRenamed("m", "times"))
