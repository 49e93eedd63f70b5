"""Track reach, playlist lengths and their approximate forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from colisten.operators.artists import entry_multiplicity


def track_popularity(entries: DataFrame) -> DataFrame:
    """Per track: entry rows and distinct playlists.

    Collapsing to ``(pid, track)`` first makes the distinct count a plain
    count with map-side partial aggregation, so a hot track never gathers
    its rows in one task.
    """
    return (entry_multiplicity(entries).groupBy("track_uri")
            .agg(F.sum("m").alias("entries"), F.count(F.lit(1)).alias("playlists")))


def top_tracks_by_playlists(entries: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` tracks in the most distinct playlists, ranked 1..k (ties by URI)."""
    top = (track_popularity(entries).select("track_uri", "playlists")
           .orderBy(F.desc("playlists"), F.asc("track_uri")).limit(k))
    w = Window.orderBy(F.desc("playlists"), F.asc("track_uri"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "track_uri", "playlists")


def playlist_lengths(entries: DataFrame) -> DataFrame:
    """``(pid, length)``: entry rows per playlist, repeats counted."""
    return entries.groupBy("pid").agg(F.count(F.lit(1)).alias("length"))


def playlist_length_distribution(entries: DataFrame) -> DataFrame:
    """How many playlists have each length."""
    return (playlist_lengths(entries).groupBy("length")
            .agg(F.count(F.lit(1)).alias("playlists")))


def approx_track_reach(entries: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Estimated distinct playlists per track by HyperLogLog sketches.

    A sketch holds a few values for a track in few playlists and never more
    than ``2 ** log2_buckets``; sketches merge in the shuffle, so the cost does
    not grow with a track's reach.
    """
    return (entries.groupBy("track_uri")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("pid", F.lit(log2_buckets))).cast("double").alias("playlists_est")))


def approx_length_quantiles(entries: DataFrame, qs: tuple[float, ...] = (0.5, 0.9, 0.99),
                            accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of playlist length, one row per ``q``.

    ``percentile_approx`` merges bounded-size summaries; with accuracy
    10000 the rank error stays within 1/10000 of the playlist count.
    """
    est = playlist_lengths(entries).agg(
        F.percentile_approx("length", list(qs), accuracy).alias("v"))
    return (est.select(F.posexplode("v").alias("i", "length"))
            .select(F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"),
                    F.col("length").cast("long").alias("length")))
