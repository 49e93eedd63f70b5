"""Near-duplicate tracks by MinHash locality-sensitive hashing.

Two tracks are near duplicates when their playlist sets overlap strongly
(Jaccard similarity ``|P(a) & P(b)| / |P(a) | P(b)|``).  Counting every
co-occurring pair costs the square of playlist lengths; LSH instead

1. collapses tracks with exactly the same playlists to their smallest track,
   to which each of them is linked;
2. computes ``bands * rows`` MinHash values per remaining track in one
   aggregation (each a ``min`` over seeded hashes of its playlists);
3. cuts the signature into bands and hashes each band to a bucket key;
4. verifies every pair that shares a bucket exactly, by joining both tracks'
   memberships on the playlist id, and keeps those whose Jaccard similarity
   reaches the threshold.

With 32 bands of 3 rows, a pair at similarity 0.5 shares a bucket with
probability 0.986, and a closer pair more often.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colisten.operators.itemsets import memberships


def minhash_signatures(member: DataFrame, num_hashes: int, seed: int = 41) -> DataFrame:
    """``(track_uri, h0 .. h{n-1})``: per track the minimum of each seeded hash
    of its playlist ids."""
    return member.groupBy("track_uri").agg(
        *[F.min(F.xxhash64(F.col("pid"), F.lit(seed + i))).alias(f"h{i}") for i in range(num_hashes)])


def band_buckets(signatures: DataFrame, bands: int, rows: int) -> DataFrame:
    """``(track_uri, band, bucket)`` with the bucket a hash of the band's values."""
    keyed = F.array(*[
        F.struct(F.lit(b).alias("band"),
                 F.xxhash64(*[F.col(f"h{b * rows + r}") for r in range(rows)]).alias("bucket"))
        for b in range(bands)])
    return signatures.select("track_uri", F.inline(keyed))


def candidate_links(buckets: DataFrame) -> DataFrame:
    """``(track_uri, rep)``: every pair of tracks that shares a bucket, ``rep`` the smaller."""
    other = buckets.withColumnRenamed("track_uri", "rep")
    return (buckets.join(other, ["band", "bucket"]).where(F.col("track_uri") > F.col("rep"))
            .select("track_uri", "rep").distinct())


def same_playlists(member: DataFrame) -> DataFrame:
    """``(track_uri, rep, n)``: the smallest track with exactly the same ``n`` playlists."""
    sets = member.groupBy("track_uri").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(F.xxhash64("pid", F.lit(s)).cast("decimal(38,0)")).alias(f"s{s}") for s in (1, 2)])
    reps = sets.groupBy("n", "s1", "s2").agg(F.min("track_uri").alias("rep"))
    return sets.join(reps, ["n", "s1", "s2"]).select("track_uri", "rep", "n")


def similar_tracks(entries: DataFrame, threshold: float = 0.5, bands: int = 32,
                   rows: int = 3) -> DataFrame:
    """Verified near-duplicate links: ``track_a < track_b``, ``shared``
    playlists, and exact ``jaccard`` of at least ``threshold``."""
    everyone = memberships(entries)
    groups = same_playlists(everyone)
    sizes = groups.where(F.col("track_uri") == F.col("rep")).select("track_uri", "n")
    member = everyone.join(sizes.select("track_uri"), "track_uri", "left_semi")
    links = candidate_links(band_buckets(minhash_signatures(member, bands * rows), bands, rows))
    left = links.join(member, "track_uri")
    right = member.select(F.col("track_uri").alias("rep"), "pid")
    shared = (left.join(right, ["rep", "pid"]).groupBy("track_uri", "rep")
              .agg(F.count(F.lit(1)).alias("shared")))
    size_a = sizes.select("track_uri", F.col("n").alias("n_a"))
    size_b = sizes.select(F.col("track_uri").alias("rep"), F.col("n").alias("n_b"))
    scored = (shared.join(size_a, "track_uri").join(size_b, "rep")
              .select(F.least("track_uri", "rep").alias("track_a"),
                      F.greatest("track_uri", "rep").alias("track_b"),
                      "shared",
                      (F.col("shared") / (F.col("n_a") + F.col("n_b") - F.col("shared"))).alias("jaccard")))
    equal = groups.where(F.col("track_uri") != F.col("rep")).select(
        F.col("rep").alias("track_a"), F.col("track_uri").alias("track_b"), F.col("n").alias("shared"),
        F.lit(1.0).alias("jaccard"))
    return scored.where(F.col("jaccard") >= F.lit(threshold)).unionByName(equal)
