"""How many playlists list a track in any choice of slice files, from stored sketches.

Each slice file leaves one HyperLogLog sketch per track that it lists: a summary of
the playlist ids, which stays small however many there are.  Sketches of several
files merge into that of all of them, and a playlist found in many counts once.  So a
new file adds rows and reads none, and any choice of files is answered without them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# 2^14 registers: a standard error of 0.8 percent.
REGISTER_BITS = 14
SUMMARY = "slice_file string, track_uri string, sketch binary"


def add_reach_summaries(rows: DataFrame, path: str) -> None:
    """Append the sketches of some export rows to those stored at ``path``; adding rows again changes no answer."""
    listed = rows.select("slice_file", "pid", F.explode(F.array_distinct("tracks.track_uri")).alias("track_uri"))
    (listed.where(F.col("track_uri").isNotNull()).groupBy("slice_file", "track_uri")
     .agg(F.hll_sketch_agg("pid", REGISTER_BITS).alias("sketch")).write.mode("append").parquet(path))


def track_reach(spark: SparkSession, path: str, choices: dict[str, list[str]]) -> DataFrame:
    """``(choice, track_uri, playlists_est)`` for each named choice of files and each track that they list.

    A choice lists file names, or what file names begin with; '' takes all files.
    """
    stored = spark.read.schema(SUMMARY).parquet(path)

    def chosen(begins: list[str]):
        return F.exists(F.array(*[F.lit(b) for b in begins]), lambda b: F.startswith("slice_file", b))

    names = F.array_compact(F.array(*[F.when(chosen(begins), F.lit(name)) for name, begins in choices.items()]))
    return (stored.select(F.explode(names).alias("choice"), "track_uri", "sketch").groupBy("choice", "track_uri")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("playlists_est")))
