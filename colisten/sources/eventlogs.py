"""Spark event logs: one JSON object per line, in one file or many rolled parts per application run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from colisten import schemas
from colisten.session import materialize

# Number and log of a rolled part, before the ending of a compressed one.
_PART_NAME = r"^events_(\d+)_(.+?)(?:\.(?:gz|bz2|deflate|lz4|snappy|zst))?$"


def parse_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Parse the JSON text of every line into the fields the log reports use.

    A line that is not one JSON object and nothing else (a blank line, say, or
    text after the object) fails the job; absent keys give NULL
    and other keys are ignored.  Field names match exactly (spaces and case
    included), and key order or spacing does not matter.
    """
    # Read as the only element of an array, a line can't hide anything behind its object.
    parsed = F.from_json(F.concat(F.lit("["), F.col(line), F.lit("]")),
                         ArrayType(schemas.EVENT_LINE), {"mode": "FAILFAST"})
    keep = [c for c in lines.columns if c != line]
    is_object = F.col(line).rlike(r"(?s)^\s*\{.*\}\s*$") & (F.size("a") == 1)
    checked = lines.select(*keep, line, parsed.alias("a")).where(
        F.when(is_object, True).otherwise(F.raise_error(F.lit("log line is not a JSON object")).cast("boolean")))
    return checked.select(*keep, F.col("a")[0].alias("j")).select(
        *keep,
        F.col("j.Event").alias("event"),
        F.col("j.`Job ID`").alias("job_id"),
        F.col("j.`Submission Time`").alias("submission_time"),
        F.col("j.`Completion Time`").alias("completion_time"),
        F.col("j.`Stage ID`").alias("stage_id"),
        F.col("j.`Task End Reason`.Reason").alias("task_end_reason"),
        F.col("j.`Task Info`.`Task ID`").alias("task_id"),
        F.col("j.`Task Info`.`Launch Time`").alias("launch_time"),
        F.col("j.`Task Info`.`Finish Time`").alias("finish_time"),
        F.col("j.`Task Metrics`.`Shuffle Write Metrics`.`Shuffle Bytes Written`")
        .alias("shuffle_bytes_written"))


def read_event_logs(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Scan JSON-lines event logs, one row per line, tagged with their log.

    ``log`` is the file name.  ``line_no`` orders the lines of one file: it
    is the split's byte offset and the line's place in the split, packed in
    a struct, so the order is known without funnelling a file through one
    task.  For logs in rolled parts, see :func:`read_rolled_logs`.
    """
    text = spark.read.text(path)
    lines = text.select(
        F.url_decode(F.regexp_replace(F.col("_metadata.file_name"), r"\+", "%2B")).alias("log"),
        F.struct(F.col("_metadata.file_block_start").alias("block"),
                 F.monotonically_increasing_id().alias("row")).alias("line_no"),
        F.col("value").alias("line"))
    return parse_lines(lines)


def read_rolled_logs(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """``(log, line_no, line)`` from rolled logs: folders of parts ``events_1_LOG``, ``events_2_LOG`` and so on.

    Parts follow each other by number and may be compressed; other files are
    ignored.  ``line_no`` counts a log's lines from 1 across its parts.  Only the
    line counts of file splits are added up in order, so the lines of a log are
    numbered in parallel.  A line that is not one JSON object fails the job.
    """
    name = F.url_decode(F.regexp_replace(F.col("_metadata.file_name"), r"\+", "%2B"))
    text = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "events_*")
            .text(path, lineSep="\n").where(name.rlike(_PART_NAME)))
    # Written once, so that both uses below see the same row numbers.
    lines, _ = materialize(text.select(
        F.regexp_extract(name, _PART_NAME, 2).alias("log"),
        F.regexp_extract(name, _PART_NAME, 1).cast("long").alias("part"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
        F.col("value").alias("line")), "rolled-lines")
    split = ["log", "part", "block"]
    earlier = Window.partitionBy("log").orderBy("part", "block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (lines.groupBy(*split).agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
              .select(*split, (F.coalesce(F.sum("n").over(earlier), F.lit(0)) + 1 - F.col("first")).alias("shift")))
    checked = parse_lines(lines.withColumn("text", F.col("line"))).select(*split, "row", "text")
    return checked.join(starts, split).select(
        "log", (F.col("row") + F.col("shift")).alias("line_no"), F.col("text").alias("line"))


def write_event_logs(lines: DataFrame, path: str) -> None:
    """Write ``(log, line_no, line)`` as one plain JSON-lines log per run, in a folder ``log=LOG``.

    The folder's files, by name, hold the lines in order; a long log has several.
    """
    (lines.repartitionByRange("log", "line_no").sortWithinPartitions("log", "line_no")
     .select("log", "line").write.partitionBy("log").text(path))


def event_lines_table(lines: DataFrame) -> DataFrame:
    """Parsed stored log lines (``log, line_no, line``)."""
    return parse_lines(lines.select("log", "line_no", "line"))
