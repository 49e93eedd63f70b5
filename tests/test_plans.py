"""Plan checks: jobs stay in the JVM, never build cartesian products, and
push the anchor filter and the column selection into the scan."""

import os

import pytest

from colisten.plans import artists, discovery, library, quality, runstats, similarity

TABLE_JOBS = [
    (artists, "avg_tracks_per_artist"), (artists, "avg_tracks_per_artist_lookup"),
    (artists, "enrich_entries"), (artists, "artist_reach"), (artists, "playlist_summary"),
    (similarity, "most_similar_track"), (similarity, "anchor_cooccurrence_scores"),
    (similarity, "pair_counts"), (similarity, "track_pairs"), (similarity, "co_entries_inner"),
    (similarity, "most_similar_artist"), (discovery, "track_popularity"),
    (discovery, "frequent_track_pairs"), (discovery, "top_tracks_by_playlists"),
    (library, "normalize_library"), (library, "upsert_playlists_latest"),
    (quality, "orphan_references"), (quality, "conflicting_keys"),
    (runstats, "run_statistics"), (runstats, "hourly_shuffle_bytes"),
]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", TABLE_JOBS, ids=[n for _, n in TABLE_JOBS])
def test_no_python_and_no_cartesian(spark, data_dir, module, name):
    df = getattr(module, name)(spark, os.path.join(data_dir, "sf0.001"))
    plan = plan_text(df)
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan


def test_anchor_filter_reaches_the_scan(spark, data_dir):
    df = similarity.playlists_containing(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "FileScan parquet" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<pid:string,track_uri:string,pos:string>" in scan
    pushed = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert f"StringContains(track_uri,{similarity.DEFAULT_ANCHOR})" in pushed


def test_column_pruning_on_wide_tables(spark, data_dir):
    df = library.slice_file_stats(spark, os.path.join(data_dir, "sf0.001"))
    scan = [line for line in plan_text(df).splitlines() if "FileScan parquet" in line][0]
    assert "description" not in scan and "collaborative" not in scan


SKEW_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_hot_track_join_is_split(spark):
    from pyspark.sql import functions as F

    from colisten.operators import artists as art

    previous = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    try:
        # Made-up entries: one track holds a third of all rows.
        entries = spark.range(30000).select(
            F.col("id").cast("string").alias("pid"),
            F.when(F.col("id") % 3 == 0, F.lit("hot"))
            .otherwise(F.concat(F.lit("t"), (F.col("id") % 500).cast("string"))).alias("track_uri"),
            F.lit(0).alias("pos"))
        tracks = spark.range(501).select(
            F.when(F.col("id") == 500, F.lit("hot"))
            .otherwise(F.concat(F.lit("t"), F.col("id").cast("string"))).alias("track_uri"),
            F.lit("n").alias("track_name"), F.lit(1).alias("duration_ms"),
            F.concat(F.lit("a"), (F.col("id") % 7).cast("string")).alias("artist_uri"),
            F.lit("b").alias("album_uri"), F.lit("B").alias("album_name"))
        artists = spark.range(7).select(F.concat(F.lit("a"), F.col("id").cast("string")).alias("artist_uri"),
                                        F.lit("x").alias("artist_name"))
        df = art.enrich_entries(entries, tracks, artists)
        assert len(df.collect()) == 30000
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin(skew=true)" in plan
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
