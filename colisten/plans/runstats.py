"""Jobs that summarise stored Spark event logs (``log_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from colisten.operators import runstats as ops
from colisten.sources import eventlogs
from colisten.sources import tables as tb


def events(spark: SparkSession, root: str) -> DataFrame:
    """Parsed stored log lines."""
    return eventlogs.event_lines_table(tb.load(spark, root, "log_lines"))


def read_event_logs(spark: SparkSession, root: str) -> DataFrame:
    """One row per stored log line with the fields the run statistics use."""
    return events(spark, root).select("log", "line_no", "event", "job_id", "submission_time",
                                      "completion_time", "shuffle_bytes_written")


def run_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Per log: total job time, jobs started, shuffle MB written, task ends."""
    return ops.run_statistics(events(spark, root))


def run_statistics_files(spark: SparkSession, path: str) -> DataFrame:
    """Run statistics straight from event-log files (one plain file per run)."""
    return ops.run_statistics(eventlogs.read_event_logs(spark, path))


def merge_rolled_event_logs(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Restore one ordered log per run in ``out`` from rolled parts; returns its lines ``(log, line_no, line)``."""
    lines = eventlogs.read_rolled_logs(spark, path)
    eventlogs.write_event_logs(lines, out)
    return lines


def job_time_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per log: summed durations of finished jobs and the number of started jobs."""
    return ops.job_time_stats(events(spark, root))


def task_shuffle_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per log: shuffle megabytes written and task-end lines."""
    return ops.task_shuffle_stats(events(spark, root))


def job_durations(spark: SparkSession, root: str) -> DataFrame:
    """Per job: submission, completion and duration."""
    return ops.job_durations(events(spark, root))


def log_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Lines per event type and log."""
    return ops.log_event_counts(events(spark, root))


def shuffle_bytes_per_stage(spark: SparkSession, root: str) -> DataFrame:
    """Per log and stage: task ends and shuffle bytes written."""
    return ops.shuffle_bytes_per_stage(events(spark, root))


def task_failure_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per log: task ends, failed ones and their share."""
    return ops.task_failure_summary(events(spark, root))


def hourly_shuffle_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Per log and UTC hour of task finish: task ends and shuffle bytes."""
    return ops.hourly_shuffle_bytes(events(spark, root))


def stage_task_skew(spark: SparkSession, root: str) -> DataFrame:
    """Per log and stage: median and longest task, their ratio and the slowest task."""
    return ops.stage_task_skew(events(spark, root))


def busy_time_per_run(spark: SparkSession, root: str) -> DataFrame:
    """Per log: how long at least one job ran, and the most jobs at the same moment."""
    return ops.busy_time(events(spark, root))


def unfinished_jobs(spark: SparkSession, root: str, limit_ms: int = 3_600_000) -> DataFrame:
    """Jobs that had not ended ``limit_ms`` after their start."""
    return ops.unfinished_jobs(events(spark, root), limit_ms)
