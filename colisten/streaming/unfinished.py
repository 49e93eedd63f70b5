"""Report jobs that have not ended within a time limit, while event logs are written.

State is kept per job: its last start and its last end by line number.  Lines may
come up to ``LATE_MS`` after newer ones, so the newest time seen, less that delay,
is the stream's watermark.

* Once any job has started or ended later than a job's limit, the job is reported
  as overdue if its end is missing.  An end that was only late takes that back.
* Once the watermark has reached the limit, nothing can change the verdict, and
  the job's state is dropped.  Jobs that ended in time get their verdict then.

Verdicts go to a change log, keyed by job, so a restart repeats none.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from colisten.operators.runstats import JOB_END, JOB_START
from colisten.sources import eventlogs
from colisten.streaming import changelog

LIMIT_MS = 3_600_000
LATE_MS = 3_600_000
KEYS = ["log", "job_id"]
# Line number and time of the last start and of the last end; the start that was reported as overdue.
_STATE = "start_line long, start long, end_line long, end long, told long"
_VERDICT = "log string, job_id long, submission_time long, overdue boolean"


def _judge(limit_ms: int):
    def judge(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        start_line, start, end_line, end, told = state.get if state.exists else (-1, None, -1, None, None)
        for batch in batches:
            for line, is_start, time in zip(batch["line_no"], batch["is_start"], batch["time"]):
                if is_start and line > start_line:
                    start_line, start = int(line), int(time)
                elif not is_start and line > end_line:
                    end_line, end = int(line), int(time)
        watermark = max(state.getCurrentWatermarkMs(), 0)
        newest = watermark + LATE_MS + 1 if watermark else 0
        limit = (end if start is None else start) + limit_ms
        overdue = start is not None and (end is None or end > limit) and newest > limit
        settled = watermark >= limit
        if start is not None and (told != start if overdue else told is not None or settled):
            yield pd.DataFrame([(*key, start, overdue)], columns=["log", "job_id", "submission_time", "overdue"])
        if settled:
            if state.exists:
                state.remove()
        else:
            state.update((start_line, start, end_line, end, start if overdue else None))
            # Called again once the watermark is past this: when a newer job shows that
            # the limit is over, and when late lines are over too.
            state.setTimeoutTimestamp(max(limit - 1 if newest > limit else limit - LATE_MS - 1, watermark, 1))
    return judge


def verdicts(lines: DataFrame, limit_ms: int = LIMIT_MS) -> DataFrame:
    """Changes of verdict, ``(log, job_id, submission_time, overdue)``, of a stream of log lines."""
    events = eventlogs.parse_lines(lines)
    is_start = F.col("event") == JOB_START
    jobs = events.where(F.col("event").isin(JOB_START, JOB_END) & F.col("job_id").isNotNull()).select(
        *KEYS, "line_no", is_start.alias("is_start"),
        F.when(is_start, F.col("submission_time")).otherwise(F.col("completion_time")).alias("time"))
    # A line exactly as late as the watermark would be dropped, hence one millisecond more.
    timed = (jobs.where(F.col("time").isNotNull()).withColumn("at", F.timestamp_millis("time"))
             .withWatermark("at", f"{LATE_MS + 1} milliseconds"))
    return timed.groupBy(*KEYS).applyInPandasWithState(
        _judge(limit_ms), _VERDICT, _STATE, "update", GroupStateTimeout.EventTimeTimeout)


def start_unfinished_jobs(spark: SparkSession, source: str, checkpoint: str, out: str, limit_ms: int = LIMIT_MS,
                          files_per_batch: int | None = None, available_now: bool = True):
    """Stream the log lines that arrive in ``source`` and keep the verdicts in a change log at ``out``."""
    reader = spark.readStream.schema("log string, line_no bigint, line string")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = verdicts(reader.parquet(source), limit_ms).writeStream.outputMode("update").foreachBatch(changelog.sink(out, KEYS))
    return changelog.run(writer, checkpoint, available_now)


def unfinished_jobs(spark: SparkSession, out: str) -> DataFrame:
    """``(log, job_id, submission_time)`` of the jobs that are overdue by what has arrived."""
    return changelog.current(spark, out, KEYS).where("overdue").select(*KEYS, "submission_time")
