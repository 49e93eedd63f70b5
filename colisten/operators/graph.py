"""Graph measures of the track co-occurrence graph.

Two tracks are linked when some playlist lists both.  Materialising those
links costs the square of every playlist's length, so both algorithms here
work on the bipartite playlist-track membership instead, which has one edge
per distinct (playlist, track) and carries exactly the same information:

* connected components: each track is linked to its playlist's smallest
  track, and the links are contracted into stars;
* PageRank with co-occurrence weights ``w(a, b)`` (distinct playlists
  holding both): the flow into ``t`` is
  ``sum over playlists p holding t of (S_p - c(t))`` with
  ``c(u) = rank(u) / W(u)`` and ``S_p`` the sum of ``c`` over ``p``, and
  ``W(u) = sum over playlists p holding u of (n_p - 1)``.

Every iteration is written as a Parquet table below the shared
checkpoint folder, so lineage stays short and a lost executor only costs
the current iteration; the previous iteration's table is then removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colisten.operators import components, pairing
from colisten.operators.itemsets import memberships
from colisten.session import materialize, remove_materialized


def connected_components(entries: DataFrame) -> DataFrame:
    """``(track_uri, component)``: the smallest track URI reachable from each track.

    Linking every track of a playlist to the playlist's smallest track joins
    the same tracks as linking all of its pairs.
    """
    spark = entries.sparkSession
    member, member_path = materialize(memberships(entries), "components-members")
    smallest = member.groupBy("pid").agg(F.min("track_uri").alias("first_track"))
    groups = components.connected_components(member.join(smallest, "pid"), "track_uri", "first_track")
    labels, _ = materialize(
        member.select("track_uri").distinct()
        .join(groups.withColumnRenamed("node", "track_uri"), "track_uri", "left")
        .select("track_uri", F.coalesce("component", "track_uri").alias("component")),
        "components-labels")
    remove_materialized(spark, member_path)
    return labels


def pagerank(entries: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             max_iterations: int = 300) -> DataFrame:
    """``(track_uri, rank)`` on the weighted co-occurrence graph; ranks sum to 1.

    Nodes are the tracks that share a playlist with another track.  With
    ``x = rank / W``, the ranks solve ``W x - damping * w x = (1 - damping) / N``.
    The weights ``w`` are symmetric, so conjugate gradients find ``x`` in far fewer
    rounds than repeated walks.  The search starts from the walk's stationary
    distribution ``W / sum W`` and stops once one more step of the walk would
    change the ranks by less than ``tol`` in all; ranks that have not settled
    after ``max_iterations`` are an error.
    """
    spark = entries.sparkSession
    member = memberships(entries)
    sizes = member.groupBy("pid").agg(F.count(F.lit(1)).alias("n"))
    shared, shared_path = materialize(
        member.join(sizes.where(F.col("n") >= 2), "pid").select("pid", "track_uri", "n"),
        "pagerank-members")
    ids, playlists = pairing.track_ids(shared), pairing.dense_ids(shared, "pid", "playlist")
    numbered, numbered_path = materialize(
        shared.join(ids, "track_uri").join(playlists, "pid").select("playlist", "tid", "n"), "pagerank-numbered")
    nodes = (numbered.groupBy("tid")
             .agg(F.sum(F.col("n") - 1).cast("double").alias("W"),
                  F.count(F.lit(1)).cast("double").alias("deg")))
    stats = nodes.agg(F.count(F.lit(1)).alias("n"), F.sum("W").alias("w")).first()
    count, total_w = stats["n"], stats["w"]
    if count == 0:
        remove_materialized(spark, shared_path)
        remove_materialized(spark, numbered_path)
        return spark.createDataFrame([], "track_uri string, rank double")
    by_track = pairing.dealt_by(numbered.select("tid", "playlist"), "tid")
    by_playlist = pairing.dealt_by(numbered.select("playlist", "tid"), "playlist")
    # ``rest`` is what the equation lacks at ``x``, ``step`` the direction of the next change.
    rest = F.lit((1.0 - damping) / count) - F.lit((1.0 - damping) / total_w) * F.col("W")
    state, path = materialize(
        nodes.select("tid", "W", "deg", F.lit(1.0 / total_w).alias("x"), rest.alias("rest"), (rest / F.col("W")).alias("step")),
        "pagerank-ranks")
    left, size = state.agg(F.sum(F.abs("rest")), F.sum(F.col("rest") * F.col("rest") / F.col("W"))).first()
    for _ in range(max_iterations):
        if left < tol:
            break
        flows = by_track.join(state.select("tid", "step"), "tid").groupBy("playlist").agg(F.sum("step").alias("S"))
        inflow = by_playlist.join(flows, "playlist").groupBy("tid").agg(F.sum("S").alias("in"))
        turned = F.col("W") * F.col("step") - F.lit(damping) * (F.col("in") - F.col("deg") * F.col("step"))
        state, new_path = materialize(
            state.join(inflow, "tid").select(*state.columns, turned.alias("turned")), "pagerank-ranks")
        remove_materialized(spark, path)
        path = new_path
        length = size / state.agg(F.sum(F.col("step") * F.col("turned"))).first()[0]
        rest = F.col("rest") - F.lit(length) * F.col("turned")
        before = size
        left, size = state.agg(F.sum(F.abs(rest)), F.sum(rest * rest / F.col("W"))).first()
        state = state.select("tid", "W", "deg", (F.col("x") + F.lit(length) * F.col("step")).alias("x"), rest.alias("rest"),
                             (rest / F.col("W") + F.lit(size / before) * F.col("step")).alias("step"))
    else:
        raise RuntimeError(f"ranks would still move by {left} after {max_iterations} rounds")
    for kept in (by_track, by_playlist):
        kept.unpersist()
    remove_materialized(spark, shared_path)
    remove_materialized(spark, numbered_path)
    return state.join(ids, "tid").select("track_uri", (F.col("x") * F.col("W")).alias("rank"))
