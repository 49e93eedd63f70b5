"""One row per track, chosen by vote among everything that describes it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colisten.functions.text import trim_control

ATTRIBUTES = ["track_name", "duration_ms", "artist_uri", "album_uri", "album_name"]


def canonical_tracks(rows: DataFrame, tracks: DataFrame) -> DataFrame:
    """``track_uri``, its five attributes, ``votes`` and ``variants``.

    Every track element of the export ``rows`` and every row of the flat
    ``tracks`` is a vote for its whole combination of attributes, so that they are
    never mixed.  The most frequent one wins, ties to the smallest.  One
    without a track or album name wins only where there is no other.  Elements
    that lack a field don't vote.
    """
    elements = rows.select(F.inline("tracks")).select(*[
        F.col(c) if c == "duration_ms" else trim_control(c).alias(c) for c in ["track_uri", *ATTRIBUTES]])
    whole = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in elements.columns])
    votes = (elements.where(whole).unionByName(tracks.select(*elements.columns))
             .groupBy("track_uri", *ATTRIBUTES).agg(F.count(F.lit(1)).alias("votes")))
    unnamed = (F.col("track_name") == "") | (F.col("album_name") == "")
    order = F.struct(unnamed.alias("unnamed"), (-F.col("votes")).alias("against"), *ATTRIBUTES)
    best = votes.groupBy("track_uri").agg(F.min(order).alias("best"), F.count(F.lit(1)).alias("variants"))
    return best.select("track_uri", *[f"best.{c}" for c in ATTRIBUTES], (-F.col("best.against")).alias("votes"), "variants")
