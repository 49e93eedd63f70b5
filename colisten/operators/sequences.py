"""Frequent track sequences: the orders in which many playlists list tracks.

A sequence occurs in a playlist that lists its tracks in this order, with any
others between them.  Spark's parallel PrefixSpan grows frequent sequences track
by track, over what follows them in each playlist.
"""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colisten.operators.itemsets import support_threshold


def frequent_track_sequences(entries: DataFrame, fraction: float = 0.005, floor: int = 10) -> DataFrame:
    """``(tracks, playlists)``: sequences of two or more tracks in at least ``max(floor, fraction * P)`` of ``P`` playlists.

    Playlists are read by ascending ``pos``.  A sequence may hold a track more
    than once; each then needs a place of its own.  Length isn't limited.
    """
    playlists = entries.select("pid").distinct().count()
    least = support_threshold(playlists, fraction, floor)
    listed = entries.where(F.col("track_uri").isNotNull())
    frequent = (listed.groupBy("track_uri").agg(F.count_distinct("pid").alias("n"))
                .where(F.col("n") >= least).select("track_uri"))
    order = F.array_sort(F.collect_list(F.struct("pos", "track_uri")))
    sequences = (listed.join(frequent, "track_uri", "left_semi").groupBy("pid").agg(order.alias("listed"))
                 .select(F.transform("listed", lambda entry: F.array(entry["track_uri"])).alias("sequence"))).persist()
    # PrefixSpan takes a share of the sequences it gets; half a playlist less keeps rounding away from the border.
    share = min(1.0, (least - 0.5) / max(sequences.count(), 1))
    found = PrefixSpan(minSupport=share, maxPatternLength=2**31 - 1).findFrequentSequentialPatterns(sequences)
    return (found.where((F.size("sequence") > 1) & (F.col("freq") >= least))
            .select(F.flatten("sequence").alias("tracks"), F.col("freq").alias("playlists")))
