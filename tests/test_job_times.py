"""Busy time and unfinished jobs against a plain timeline, over log lines made up for the test."""

import json
import random

from colisten.operators import runstats as ops
from colisten.sources import eventlogs
from colisten.streaming import unfinished

LINES = "log string, line_no bigint, line string"
HOUR = 3_600_000


def event(kind, job, time):
    field = "Submission Time" if kind == "Start" else "Completion Time"
    return json.dumps({"Event": f"SparkListenerJob{kind}", "Job ID": job, field: time})


def busy_brute(jobs):
    """``jobs`` are ``(start, end)``; counts the jobs that run in every single millisecond."""
    at_work = {}
    for start, end in jobs:
        for moment in range(start, end):
            at_work[moment] = at_work.get(moment, 0) + 1
    peak = max(at_work.values(), default=0)
    return len(at_work), peak, min((m for m, n in at_work.items() if n == peak), default=None)


def test_busy_time_matches_a_timeline(spark):
    rng = random.Random(4)
    rows, expected = [("idle", 1, "{}")], {"idle": (0, 0, None)}
    for log in range(12):
        # Around the turn of an hour, so that jobs reach into the next one.
        jobs = [(HOUR - 60 + rng.randrange(100), rng.randrange(60)) for _ in range(rng.randrange(9))]
        lines = [event(kind, job, start + length * (kind == "End"))
                 for job, (start, length) in enumerate(jobs) for kind in ("Start", "End")]
        lines += [event("Start", 90, 5), event("End", 91, HOUR)]
        rows += [(f"log{log}", i, line) for i, line in enumerate(lines)]
        expected[f"log{log}"] = busy_brute([(start, start + length) for start, length in jobs])
    rows += [("long", 1, event("Start", 0, 10)), ("long", 2, event("End", 0, 5 * HOUR + 10))]
    expected["long"] = (5 * HOUR, 1, 10)
    events = eventlogs.event_lines_table(spark.createDataFrame(rows, LINES))
    assert {r["log"]: tuple(r)[1:] for r in ops.busy_time(events).collect()} == expected


def test_stream_of_unfinished_jobs(spark, scratch):
    base = 100 * HOUR
    # Each arrival and, after it, the jobs that must be overdue.
    arrivals = [
        ([event("Start", 0, base), event("Start", 1, base + 5), event("Start", 2, base + 10)], set()),
        ([event("Start", 3, base + HOUR + 7)], {0, 1}),
        # Job 0 ended in time, but its line is late; job 1's end is really too late.
        ([event("End", 0, base + HOUR), event("End", 1, base + HOUR + 6)], {1}),
        ([event("Start", 4, base + 9 * HOUR)], {1, 2, 3}),
        ([event("End", 3, base + 9 * HOUR), event("End", 4, base + 9 * HOUR + 1)], {1, 2, 3}),
    ]
    lines, number = [], 0
    for batch, overdue in arrivals:
        new = [("run", number + i, line) for i, line in enumerate(batch)]
        number += len(new)
        lines += new
        spark.createDataFrame(new, LINES).write.mode("append").parquet(f"{scratch}/in")
        unfinished.start_unfinished_jobs(spark, f"{scratch}/in", f"{scratch}/ck", f"{scratch}/out")
        got = {r["job_id"] for r in unfinished.unfinished_jobs(spark, f"{scratch}/out").collect()}
        events = eventlogs.event_lines_table(spark.createDataFrame(lines, LINES))
        assert got == overdue == {r["job_id"] for r in ops.unfinished_jobs(events, HOUR).collect()}
    state = spark.read.format("statestore").load(f"{scratch}/ck")
    # Jobs 0 to 2 are settled; 3 and 4 had a line in the last arrival.
    assert {r["key"]["job_id"] for r in state.select("key").collect()} == {3, 4}
