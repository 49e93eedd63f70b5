"""Run statistics from event-log files and from stored log lines."""

import glob
import gzip
import json
import os

import pytest

from colisten.operators import runstats as ops
from colisten.plans import runstats as jobs
from colisten.sources import eventlogs

# Event-log lines made up for the test: three jobs (one never ends), two
# task ends with shuffle bytes and one failed task without metrics.
APP_1 = [
    {"Event": "SparkListenerLogStart", "Spark Version": "3.5.1"},
    {"Event": "SparkListenerJobStart", "Job ID": 0, "Submission Time": 1000, "Stage IDs": [0]},
    {"Event": "SparkListenerJobStart", "Job ID": 1, "Submission Time": 1200},
    {"Event": "SparkListenerTaskEnd", "Stage ID": 0, "Task End Reason": {"Reason": "Success"},
     "Task Info": {"Finish Time": 1400},
     "Task Metrics": {"Shuffle Write Metrics": {"Shuffle Bytes Written": 1048576}}},
    {"Event": "SparkListenerJobEnd", "Job ID": 0, "Completion Time": 1500},
    {"Stage ID": 1, "Event": "SparkListenerTaskEnd", "Task End Reason": {"Reason": "Success"},
     "Task Info": {"Finish Time": 3601000},
     "Task Metrics": {"Shuffle Write Metrics": {"Shuffle Bytes Written": 524288}}},
    {"Event": "SparkListenerTaskEnd", "Stage ID": 1, "Task End Reason": {"Reason": "ExceptionFailure"},
     "Task Info": {"Finish Time": 3602000}},
    {"Event": "SparkListenerJobEnd", "Job ID": 1, "Completion Time": 1900},
    {"Event": "SparkListenerJobStart", "Job ID": 2, "Submission Time": 2000},
]


def write_logs(folder):
    with open(os.path.join(folder, "app-1"), "w") as fh:
        for i, line in enumerate(APP_1):
            fh.write(json.dumps(line, separators=(",", ":") if i % 2 else (", ", ": ")) + "\n")
    with open(os.path.join(folder, "app-2"), "w") as fh:
        fh.write(json.dumps({"Event": "SparkListenerLogStart"}) + "\n")
    open(os.path.join(folder, "app-3"), "w").close()


def test_run_statistics_from_files(spark, scratch):
    write_logs(scratch)
    rows = {r["log"]: tuple(r)[1:] for r in jobs.run_statistics_files(spark, scratch).collect()}
    assert rows == {"app-1": (1200, 3, 1.5, 3), "app-2": (0, 0, 0.0, 0)}


def lines_table(spark):
    rows = [("app-1", i + 1, json.dumps(line)) for i, line in enumerate(APP_1)]
    # A job end written before its start, and a job id started twice.
    rows += [("app-4", 1, json.dumps({"Event": "SparkListenerJobEnd", "Job ID": 7, "Completion Time": 90})),
             ("app-4", 2, json.dumps({"Event": "SparkListenerJobStart", "Job ID": 7, "Submission Time": 10})),
             ("app-4", 3, json.dumps({"Event": "SparkListenerJobStart", "Job ID": 7, "Submission Time": 40}))]
    return eventlogs.event_lines_table(spark.createDataFrame(rows, "log string, line_no bigint, line string"))


def test_run_statistics_from_lines(spark):
    rows = {r["log"]: tuple(r)[1:] for r in ops.run_statistics(lines_table(spark)).collect()}
    assert rows == {"app-1": (1200, 3, 1.5, 3), "app-4": (50, 1, 0.0, 0)}


def test_job_durations_and_tasks(spark):
    events = lines_table(spark)
    durations = {(r["log"], r["job_id"]): r["duration_ms"] for r in ops.job_durations(events).collect()}
    assert durations == {("app-1", 0): 500, ("app-1", 1): 700, ("app-1", 2): None, ("app-4", 7): 50}
    failures = {r["log"]: (r["tasks"], r["failed"]) for r in ops.task_failure_summary(events).collect()}
    assert failures == {"app-1": (3, 1)}
    stages = {(r["log"], r["stage_id"]): (r["tasks"], r["shuffle_bytes"])
              for r in ops.shuffle_bytes_per_stage(events).collect()}
    assert stages == {("app-1", 0): (1, 1048576), ("app-1", 1): (2, 524288)}
    hours = sorted((r["hour_start"].hour, r["tasks"], r["shuffle_bytes"])
                   for r in ops.hourly_shuffle_bytes(events).collect())
    assert hours == [(0, 1, 1048576), (1, 2, 524288)]


def test_non_json_line_fails(spark):
    bad = spark.createDataFrame([("app", 1, "not json")], "log string, line_no bigint, line string")
    with pytest.raises(Exception):
        ops.run_statistics(eventlogs.event_lines_table(bad)).collect()


def test_line_order_survives_split_files(spark, scratch):
    # Job 7 starts twice (made-up lines); the later start must win even when
    # the file is read in many small splits.
    lines = [{"Event": "SparkListenerJobStart", "Job ID": 7, "Submission Time": 10, "pad": "x" * 200}]
    lines += [{"Event": "SparkListenerTaskEnd", "Stage ID": 0, "pad": "y" * 200} for _ in range(40)]
    lines += [{"Event": "SparkListenerJobStart", "Job ID": 7, "Submission Time": 40},
              {"Event": "SparkListenerJobEnd", "Job ID": 7, "Completion Time": 90}]
    with open(os.path.join(scratch, "app-9"), "w") as fh:
        fh.write("\n".join(json.dumps(line) for line in lines) + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        events = eventlogs.read_event_logs(spark, scratch)
        assert events.rdd.getNumPartitions() > 1
        rows = [tuple(r) for r in ops.run_statistics(events).collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert rows == [("app-9", 50, 1, 0.0, 40)]


def write_rolled(folder, parts):
    """Write made-up parts ``{number: text}`` of a log "app.1"; even ones are compressed."""
    os.makedirs(f"{folder}/app.1")
    open(f"{folder}/app.1/appstatus_app.1", "w").close()
    for number, text in parts.items():
        ending, opener = (".gz", gzip.open) if number % 2 == 0 else ("", open)
        with opener(f"{folder}/app.1/events_{number}_app.1{ending}", "wb") as f:
            f.write(text.encode())


def test_rolled_logs_become_one_ordered_log(spark, scratch):
    lines = [f'{{"Event": "é{i}",  "Job ID":{i}}}' for i in range(300)]
    write_rolled(f"{scratch}/in", {n + 1: "".join(x + "\n" for x in lines[25 * n:25 * n + 25]) for n in range(12)})
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    try:
        merged = jobs.merge_rolled_event_logs(spark, f"{scratch}/in", f"{scratch}/out")
        assert sorted(map(tuple, merged.collect())) == [("app.1", i + 1, x) for i, x in enumerate(lines)]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    files = sorted(glob.glob(f"{scratch}/out/log=app.1/part-*"))
    assert "".join(open(f, encoding="utf-8").read() for f in files).splitlines() == lines


def test_broken_line_in_rolled_log_fails(spark, scratch):
    write_rolled(scratch, {1: '{"Event": "a\nb"}\n'})
    with pytest.raises(Exception, match="JSON|MALFORMED"):
        eventlogs.read_rolled_logs(spark, scratch).collect()
