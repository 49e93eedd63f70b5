"""How deep each track sits in the dense heart of the library: k-cores of the membership.

The k-core is what remains of tracks and playlists when those with fewer than k
partners left are removed again and again.  Instead of one removal after another,
every track and playlist keeps a bound on its core.  Starting from the number of
partners, the bound becomes the greatest h such that h partners have a bound of at
least h.  Bounds only fall, and where none changes any more they are the cores.

Only the membership is used, never pairs of tracks, and partners are counted by
their bound before anything is gathered, so a track in every playlist is a few rows.
Tracks are numbers meanwhile, and the membership stays in place: only bounds travel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from colisten.operators import pairing
from colisten.operators.itemsets import memberships
from colisten.session import materialize, remove_materialized


def _bounds(member: DataFrame, node: str, partner: str, partners: DataFrame) -> DataFrame:
    """``(node, core)``: the greatest h such that h of a node's partners have a ``core`` of at least h."""
    counts = member.join(partners, partner).groupBy(node, "core").agg(F.count(F.lit(1)).alias("n"))
    reaching = F.sum("n").over(Window.partitionBy(node).orderBy(F.desc("core")))
    return (counts.select(node, F.least("core", reaching).alias("h"))
            .groupBy(node).agg(F.max("h").alias("core")))


def core_tracks(entries: DataFrame) -> DataFrame:
    """``(track_uri, core)``: the greatest k whose k-core holds the track.

    Repeats within a playlist count once; rows without a track or playlist don't count.
    """
    spark = entries.sparkSession
    known = memberships(entries.where(F.col("track_uri").isNotNull() & F.col("pid").isNotNull()))
    ids, _ = materialize(pairing.track_ids(known), "cores-ids")
    member, _ = materialize(known.join(ids, "track_uri").select("pid", "tid"), "cores-members")
    by_track, by_playlist = pairing.dealt_by(member, "tid"), pairing.dealt_by(member, "pid")
    tracks, path = materialize(by_track.groupBy("tid").agg(F.count(F.lit(1)).alias("core")), "cores-tracks")
    before, total = None, tracks.agg(F.sum("core")).first()[0]
    while total != before:
        playlists = _bounds(by_track, "pid", "tid", tracks)
        tracks, new_path = materialize(_bounds(by_playlist, "tid", "pid", playlists), "cores-tracks")
        remove_materialized(spark, path)
        path = new_path
        before, total = total, tracks.agg(F.sum("core")).first()[0]
    by_track.unpersist()
    by_playlist.unpersist()
    return tracks.join(ids, "tid").select("track_uri", F.col("core").cast("int").alias("core"))
