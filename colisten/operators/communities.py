"""Communities of tracks that listeners play together, by modularity.

Two tracks are linked by the number of playlists that list both.  As in the
Louvain method, every track starts alone and moves to the neighbouring
community where modularity gains most; settled communities then move as wholes.

The links are never stored.  What a node ``a`` has with a community ``C`` is the
sum over its playlists of ``m(p, a) * n(p, C)``, the numbers of tracks both have
there.  Tracks and communities are numbers, and each node gets a playlist's
communities as one list, so pairs come into being only where they are summed.

All nodes decide at once.  A hash says which communities take members in a round
and which may lose them, so two nodes never swap places; the next round has the
roles reversed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from colisten.operators import pairing
from colisten.operators.itemsets import memberships
from colisten.session import materialize

MIN_GAIN = 0.002        # a level ends when two rounds raise modularity by less


def _modularity(held: DataFrame, nodes: DataFrame, weight: int) -> float:
    sizes = held.join(nodes.select("node", "community"), "node").groupBy("pid", "community").agg(F.sum("m").alias("n"))
    inside = sizes.agg(F.sum(F.col("n") * (F.col("n") - 1))).first()[0]
    share = F.sum("degree") / F.lit(float(weight))
    expected = nodes.groupBy("community").agg(share.alias("s")).agg(F.sum(F.col("s") * F.col("s"))).first()[0]
    return inside / weight - expected


def _candidates(dealt: DataFrame, most: float, tasks: int) -> DataFrame:
    """``(node, community, links)`` of the communities that a node may gain most from.

    ``most`` is the largest community's share of all links.  It limits what any
    community can lose against its links, so those with too few links can't win.
    """
    alike = dealt.where("takes").groupBy("pid", "n").agg(F.collect_set("community").alias("communities"))
    some = F.filter("communities", lambda c: F.pmod(c, F.col("splits")) == F.col("split"))
    sent = (dealt.where("NOT takes").select("pid", "node", "degree", "splits", "m").join(alike, "pid")
            .withColumn("split", F.explode(F.sequence(F.lit(0), F.col("splits") - 1)))
            .select("node", "split", "degree", (F.col("m") * F.col("n")).alias("weight"),
                    F.when(F.col("splits") > 1, some).otherwise(F.col("communities")).alias("communities"))
            .repartition(tasks, "node", "split"))
    links = (sent.select("node", "split", "degree", "weight", F.explode("communities").alias("community"))
             .groupBy("node", "split", "degree", "community").agg(F.sum("weight").alias("links")))
    top = F.max("links").over(Window.partitionBy("node", "split"))
    return (links.withColumn("top", top).where(F.col("links") >= F.col("top") - F.col("degree") * F.lit(most))
            .select("node", "community", "links"))


def _move(held: DataFrame, nodes: DataFrame, weight: int, turn: int, tasks: int) -> DataFrame:
    """``nodes`` after the best move of every node whose community may lose members."""
    takes = F.pmod(F.xxhash64("community", F.lit(turn // 2)) + turn, F.lit(2)) == 0
    listed = held.join(nodes, "node").withColumn("takes", takes).repartition(tasks, "pid")
    dealt = listed.withColumn("n", F.sum("m").over(Window.partitionBy("pid", "community"))).persist()
    totals = nodes.groupBy("community").agg(F.sum("degree").alias("total"))
    most = totals.agg(F.max("total")).first()[0] / weight
    share = F.col("total") / F.lit(float(weight))
    best = (_candidates(dealt, most, tasks).join(totals, "community").join(nodes.select("node", "degree"), "node")
            .groupBy("node").agg(F.max(F.struct((F.col("links") - F.col("degree") * share).alias("gain"), "community"))
                                 .alias("best")))
    stay = dealt.where("NOT takes").groupBy("node").agg(F.sum(F.col("m") * (F.col("n") - F.col("m"))).alias("links"))
    kept = F.col("links") - F.col("degree") * ((F.col("total") - F.col("degree")) / F.lit(float(weight)))
    # Of equal gains, staying wins.
    new = F.when(F.col("best.gain") > kept, F.col("best.community")).otherwise(F.col("community"))
    moved, _ = materialize(nodes.join(totals, "community").join(stay, "node", "left").join(best, "node", "left")
                           .select("node", "degree", "splits", new.alias("community")), "communities-nodes")
    dealt.unpersist()
    return moved


def track_communities(entries: DataFrame) -> DataFrame:
    """``(track_uri, community)``: each track with the smallest track of its community.

    Repeats within a playlist don't count.  A track that shares no playlist
    with another is alone; rows without a track are ignored.
    """
    spark = entries.sparkSession
    listed = memberships(entries.where(F.col("track_uri").isNotNull()))
    ids, _ = materialize(pairing.track_ids(listed), "communities-tracks")
    member, _ = materialize(listed.where(F.col("pid").isNotNull()).join(ids, "track_uri")
                            .select("pid", F.col("tid").alias("node")), "communities-members")
    sizes = member.groupBy("pid").agg(F.count(F.lit(1)).alias("size"))
    level, _ = materialize(member.join(sizes.where("size > 1"), "pid")
                           .select("pid", "node", F.lit(1).cast("long").alias("m"), "size"), "communities-level")
    labels = ids.select("tid", F.col("tid").alias("node"))
    weight = level.agg(F.sum(F.col("m") * (F.col("size") - 1))).first()[0]
    reached, turn = None, 0
    while weight:
        held = pairing.dealt_by(level, "node")
        # A node of very many playlists is split by its communities over several tasks.
        splits = F.ceil(F.count(F.lit(1)) / pairing.SPLIT_AFTER).cast("int")
        degrees = held.groupBy("node").agg(F.sum(F.col("m") * (F.col("size") - 1)).alias("degree"), splits.alias("splits"))
        best, _ = materialize(degrees.withColumn("community", F.col("node")), "communities-nodes")
        lengths = level.groupBy("pid").agg(F.count(F.lit(1)).alias("n"))
        # Half of the nodes move in a turn, to half of the communities.
        tasks = pairing.tasks_for(spark, lengths.agg(F.sum(F.col("n") * F.col("n"))).first()[0] // 4)
        before = reached = _modularity(held, best, weight) if reached is None else reached
        nodes, rising = best, True
        while rising:
            for turn in (turn + 1, turn + 2):
                nodes = _move(held, nodes, weight, turn, tasks)
            now = _modularity(held, nodes, weight)
            rising = now > reached + MIN_GAIN
            if now > reached:
                best, reached = nodes, now
        held.unpersist()
        # Communities are the next level's nodes.
        labels, _ = materialize(labels.join(best.select("node", "community"), "node", "left")
                                .select("tid", F.coalesce("community", "node").alias("node")),
                                "communities-labels")
        if reached <= before + MIN_GAIN:
            break
        level, _ = materialize(level.join(best.select("node", "community"), "node")
                               .groupBy("pid", "size", F.col("community").alias("node")).agg(F.sum("m").alias("m")),
                               "communities-level")
    # The numbers follow the order of the URIs.
    first = labels.groupBy("node").agg(F.min("tid").alias("first"))
    named = ids.select(F.col("tid").alias("first"), F.col("track_uri").alias("community"))
    return labels.join(first, "node").join(named, "first").join(ids, "tid").select("track_uri", "community")
