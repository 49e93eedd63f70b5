"""Per-run statistics from parsed event-log lines.

Input rows carry ``log``, an ordering column (``line_no``) and the parsed
fields of :mod:`colisten.sources.eventlogs`.  A job id that starts (or
ends) twice keeps the line that comes last in its log; a job end written
before its start still pairs with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

JOB_START = "SparkListenerJobStart"
JOB_END = "SparkListenerJobEnd"
TASK_END = "SparkListenerTaskEnd"
BYTES_PER_MB = 1048576.0
HOUR_MS = 3600000


def job_times(events: DataFrame, order: str = "line_no") -> DataFrame:
    """``(log, job_id, submission_time, completion_time)`` per job that has a
    start or an end line; each time comes from the last such line."""
    jobs = events.where(F.col("event").isin(JOB_START, JOB_END) & F.col("job_id").isNotNull())
    is_start = F.col("event") == JOB_START
    is_end = F.col("event") == JOB_END
    return jobs.groupBy("log", "job_id").agg(
        F.max_by(F.col("submission_time"), F.when(is_start, F.col(order))).alias("submission_time"),
        F.max(is_start.cast("int")).alias("_started"),
        F.max_by(F.col("completion_time"), F.when(is_end, F.col(order))).alias("completion_time"),
        F.max(is_end.cast("int")).alias("_ended"))


def job_durations(events: DataFrame, order: str = "line_no") -> DataFrame:
    """Per job: submission, completion and duration (NULL when either is missing)."""
    return job_times(events, order).select(
        "log", "job_id", "submission_time", "completion_time",
        (F.col("completion_time") - F.col("submission_time")).alias("duration_ms"))


def _logs(events: DataFrame) -> DataFrame:
    return events.select("log").distinct()


def job_time_stats(events: DataFrame, order: str = "line_no") -> DataFrame:
    """Per log: summed durations of jobs with both a start and an end, and
    the number of started jobs; logs without jobs give 0 and 0."""
    per_job = job_times(events, order)
    both = (F.col("_started") == 1) & (F.col("_ended") == 1)
    per_log = per_job.groupBy("log").agg(
        F.sum(F.when(both, F.col("completion_time") - F.col("submission_time"))).alias("t"),
        F.count_if(F.col("_started") == 1).alias("n"))
    return (_logs(events).join(per_log, "log", "left")
            .select("log", F.coalesce("t", F.lit(0)).cast("long").alias("total_job_time"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("job_count")))


def task_shuffle_stats(events: DataFrame) -> DataFrame:
    """Per log: shuffle megabytes written and task-end lines (failed included)."""
    is_task = F.col("event") == TASK_END
    return events.groupBy("log").agg(
        (F.coalesce(F.sum(F.when(is_task, F.col("shuffle_bytes_written"))), F.lit(0))
         / F.lit(BYTES_PER_MB)).cast("double").alias("shuffled_data_mb"),
        F.count_if(is_task).alias("task_count"))


def run_state(events: DataFrame, order: str = "line_no") -> DataFrame:
    """One row per job and one per log that hold all the run statistics need."""
    is_job = F.col("event").isin(JOB_START, JOB_END) & F.col("job_id").isNotNull()
    start, end, task = (F.col("event") == e for e in (JOB_START, JOB_END, TASK_END))
    return events.select(
        "*", F.when(is_job, F.lit("job")).otherwise(F.lit("log")).alias("kind"),
        F.when(is_job, F.col("job_id")).otherwise(F.lit(0).cast("long")).alias("key"),
    ).groupBy("log", "kind", "key").agg(
        F.max_by("submission_time", F.when(start, F.col(order))).alias("submission_time"),
        F.max(start.cast("int")).alias("started"),
        F.max_by("completion_time", F.when(end, F.col(order))).alias("completion_time"),
        F.max(end.cast("int")).alias("ended"),
        F.count_if(task).alias("tasks"),
        F.sum(F.when(task, F.col("shuffle_bytes_written"))).alias("bytes"))


def summarise_state(state: DataFrame) -> DataFrame:
    """The run statistics of every log in a :func:`run_state`."""
    job = F.col("kind") == "job"
    both = job & (F.col("started") == 1) & (F.col("ended") == 1)
    return state.groupBy("log").agg(
        F.coalesce(F.sum(F.when(both, F.col("completion_time") - F.col("submission_time"))),
                   F.lit(0)).cast("long").alias("total_job_time"),
        F.count_if(job & (F.col("started") == 1)).alias("job_count"),
        (F.coalesce(F.sum("bytes"), F.lit(0)) / F.lit(BYTES_PER_MB)).cast("double").alias("shuffled_data_mb"),
        F.coalesce(F.sum("tasks"), F.lit(0)).cast("long").alias("task_count"))


def run_statistics(events: DataFrame, order: str = "line_no") -> DataFrame:
    """Per log: total job time, jobs started, shuffle MB written, task ends; one scan."""
    return summarise_state(run_state(events, order))


def log_event_counts(events: DataFrame) -> DataFrame:
    """Lines per (log, event type); lines without an event count under NULL."""
    return events.groupBy("log", "event").agg(F.count(F.lit(1)).alias("lines"))


def shuffle_bytes_per_stage(events: DataFrame) -> DataFrame:
    """Per (log, stage): task ends and shuffle bytes written (0 if none)."""
    return (events.where(F.col("event") == TASK_END)
            .groupBy("log", "stage_id")
            .agg(F.count(F.lit(1)).alias("tasks"),
                 F.coalesce(F.sum("shuffle_bytes_written"), F.lit(0)).cast("long").alias("shuffle_bytes")))


def task_failure_summary(events: DataFrame) -> DataFrame:
    """Per log with task ends: tasks, failed ones (a reason other than
    ``Success``) and their share."""
    failed = F.col("task_end_reason").isNotNull() & (F.col("task_end_reason") != "Success")
    return (events.where(F.col("event") == TASK_END).groupBy("log")
            .agg(F.count(F.lit(1)).alias("tasks"), F.count_if(failed).alias("failed"))
            .select("log", "tasks", "failed",
                    (F.col("failed") / F.col("tasks")).cast("double").alias("failed_share")))


def hour_start(millis_col: str) -> F.Column:
    """Epoch milliseconds truncated to the whole UTC hour, as a timestamp."""
    hour_ms = F.col(millis_col) - F.pmod(F.col(millis_col), F.lit(3600000))
    return F.timestamp_millis(hour_ms)


def hourly_shuffle_bytes(events: DataFrame) -> DataFrame:
    """Per (log, hour of task finish): task ends and shuffle bytes written."""
    tasks = events.where((F.col("event") == TASK_END) & F.col("finish_time").isNotNull())
    return (tasks.groupBy("log", hour_start("finish_time").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("tasks"),
                 F.coalesce(F.sum("shuffle_bytes_written"), F.lit(0)).cast("long").alias("shuffle_bytes")))


def stage_task_skew(events: DataFrame) -> DataFrame:
    """Per (log, stage): how far the slowest task stands out from the median one.

    Every task end with a stage and both times counts, failed ones included.
    ``skew`` is the longest duration over the exact median, NULL for a median
    of 0; of equally slow tasks, the smallest id is named.
    """
    duration = F.col("finish_time") - F.col("launch_time")
    tasks = (events.where((F.col("event") == TASK_END) & F.col("stage_id").isNotNull())
             .select("log", "stage_id", "task_id", duration.alias("ms")).where(F.col("ms").isNotNull()))
    # The median keeps a count per distinct duration, which combines before the shuffle.
    return (tasks.groupBy("log", "stage_id")
            .agg(F.count(F.lit(1)).alias("tasks"), F.median("ms").alias("median_ms"),
                 F.max(F.struct("ms", (-F.col("task_id")).alias("id"))).alias("slowest"))
            .select("log", "stage_id", "tasks", "median_ms", F.col("slowest.ms").alias("max_ms"),
                    (F.col("slowest.ms") / F.nullif("median_ms", F.lit(0.0))).alias("skew"),
                    (-F.col("slowest.id")).alias("slowest_task_id")))


def busy_time(events: DataFrame, order: str = "line_no") -> DataFrame:
    """``(log, busy_ms, peak_jobs, peak_start)``: how long any job of a log ran, and how many ran at once.

    A sweep over the moments at which jobs start or end: the running total of
    starts less ends is the number of jobs at work until the next moment.  It is
    taken in two steps, per hour and within each hour, so the moments of one busy
    log are spread over many tasks.  Jobs that lack a time, or end no later than
    they start, never run.
    """
    state = run_state(events, order)
    start, end = F.col("submission_time"), F.col("completion_time")

    def step(moment, change):
        return F.struct(moment.alias("moment"), F.lit(change).alias("change"))

    # A log without jobs stays as a row without a moment.
    nothing = F.array(step(F.lit(None).cast("long"), 0))
    steps = state.select("log", F.inline(F.when(start < end, F.array(step(start, 1), step(end, -1))).otherwise(nothing)))
    moments = steps.groupBy("log", F.floor(F.col("moment") / HOUR_MS).alias("hour"), "moment").agg(F.sum("change").alias("change"))
    hours = moments.groupBy("log", "hour").agg(F.sum("change").alias("change"), F.min("moment").alias("opens"))
    by_hour = Window.partitionBy("log").orderBy("hour")
    carried = hours.select("log", "hour", F.lead("opens").over(by_hour).alias("next_opens"),
                           (F.sum("change").over(by_hour) - F.col("change")).alias("before"))
    # Joined by null-safe equality, as an hour is null where no job ran.
    joined = moments.join(carried.toDF("_log", "_hour", "next_opens", "before"),
                          (F.col("log") == F.col("_log")) & F.col("hour").eqNullSafe(F.col("_hour")))
    within = Window.partitionBy("log", "hour").orderBy("moment")
    running = joined.select("log", "moment", (F.col("before") + F.sum("change").over(within)).alias("jobs"),
                            F.coalesce(F.lead("moment").over(within), "next_opens").alias("until"))
    busy = F.when(F.col("jobs") > 0, F.col("until") - F.col("moment"))
    peak = F.max(F.struct("jobs", (-F.col("moment")).alias("earliest")))
    return running.groupBy("log").agg(F.coalesce(F.sum(busy), F.lit(0)).alias("busy_ms"), peak.alias("peak")).select(
        "log", "busy_ms", F.col("peak.jobs").alias("peak_jobs"),
        F.when(F.col("peak.jobs") > 0, -F.col("peak.earliest")).alias("peak_start"))


def unfinished_jobs(events: DataFrame, limit_ms: int, order: str = "line_no") -> DataFrame:
    """``(log, job_id, submission_time)`` of jobs that hadn't ended ``limit_ms`` after their start.

    A job whose limit no job start or end of any log has passed yet is left out.
    """
    times = F.when(F.col("event") == JOB_START, F.col("submission_time")).when(F.col("event") == JOB_END, F.col("completion_time"))
    newest = events.where(F.col("job_id").isNotNull()).agg(F.max(times))
    limit = F.col("submission_time") + F.lit(limit_ms)
    in_time = F.coalesce(F.col("completion_time") <= limit, F.lit(False))
    return (job_times(events, order).where(F.col("submission_time").isNotNull() & ~in_time & (newest.scalar() > limit))
            .select("log", "job_id", "submission_time"))
