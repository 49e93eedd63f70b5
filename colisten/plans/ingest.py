"""Incremental ingest of slice files into staged parts, then one merge.

Each run lists the slice files, skips those recorded as done, writes the four
tables of all others as one batch of parts and then records its files.  The
merge reads recorded batches only.  A run may stop at any point: parts without
a record are never read and their files are ingested again, so no file is
repeated or skipped.  The merge de-duplicates tracks and artists over all files
and writes the four headerless CSV tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colisten import schemas
from colisten.operators import library as lib
from colisten.plans.library import write_library
from colisten.session import materialize, remove_materialized
from colisten.sources import slices

RECORD = "slice_file string, batch string"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def list_slice_files(spark: SparkSession, source: str) -> list[str]:
    """Names of the ``*.json`` files directly below ``source``, sorted."""
    fs, hpath = _fs(spark, source)
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath)
                  if s.isFile() and s.getPath().getName().endswith(".json"))


def _recorded(spark: SparkSession, work: str) -> DataFrame:
    """``(slice_file, batch)`` of every ingested file."""
    fs, hpath = _fs(spark, f"{work}/done")
    if not fs.exists(hpath):
        return spark.createDataFrame([], RECORD)
    return spark.read.schema(RECORD).parquet(f"{work}/done")


def new_files(spark: SparkSession, source: str, work: str) -> list[str]:
    """Slice files below ``source`` that aren't recorded as ingested, sorted."""
    offered = spark.createDataFrame([(name,) for name in list_slice_files(spark, source)], "slice_file string")
    todo = offered.join(_recorded(spark, work), "slice_file", "left_anti")
    return sorted(row["slice_file"] for row in todo.collect())


def stage_files(spark: SparkSession, source: str, names: list[str], work: str) -> str:
    """Write the four tables of some slice files as a new batch of parts; returns the batch."""
    fs, hsource = _fs(spark, source)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = [slices.literal_path(fs.makeQualified(path(hsource, name)).toString()) for name in names]
    playlists, parsed = materialize(slices.read_slices(spark, files), "ingest")
    batch = uuid.uuid4().hex
    for table, rows in lib.library_tables(playlists).items():
        rows.write.parquet(f"{work}/parts/{table}/{batch}")
    remove_materialized(spark, parsed)
    return batch


def record_files(spark: SparkSession, names: list[str], batch: str, work: str) -> None:
    """Record a batch's files as ingested, all at once: the record is one file."""
    (spark.createDataFrame([(name, batch) for name in names], RECORD).coalesce(1)
     .write.mode("append").parquet(f"{work}/done"))


def ingest_new_files(spark: SparkSession, source: str, work: str,
                     max_files: int | None = None) -> list[str]:
    """Ingest slice files not yet done, at most ``max_files`` of them; returns their names."""
    todo = new_files(spark, source, work)[:max_files]
    if todo:
        record_files(spark, todo, stage_files(spark, source, todo, work), work)
    return todo


def merged_tables(spark: SparkSession, work: str) -> dict[str, DataFrame]:
    """The four tables over every recorded batch; tracks and artists distinct."""
    batches = [row["batch"] for row in _recorded(spark, work).select("batch").distinct().collect()]
    nothing = slices.slice_rows(spark.createDataFrame([], schemas.SLICE_PLAYLIST).withColumn("slice_file", F.lit("")))
    tables = lib.library_tables(nothing)
    if batches:
        tables = {table: spark.read.schema(empty.schema).parquet(*[f"{work}/parts/{table}/{b}" for b in batches])
                  for table, empty in tables.items()}
    return {table: df.distinct() if table in ("tracks", "artists") else df for table, df in tables.items()}


def merge_parts(spark: SparkSession, work: str, out: str) -> DataFrame:
    """Write the merged tables as headerless CSV under ``out``; returns them
    as ``table_name, f1..f6`` rows."""
    tables = merged_tables(spark, work)
    write_library(tables, out, lenient=False)
    return lib.as_rows(tables)
