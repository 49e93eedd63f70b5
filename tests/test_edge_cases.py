"""Inputs that once gave a wrong or missing answer; all rows are made up."""

import json
import os
import random

import pytest

from colisten.__main__ import typed_params
from colisten.operators import exports, lsh, runstats
from colisten.plans import artists, library
from colisten.sources import eventlogs
from colisten.sources import tables as tb


@pytest.mark.parametrize("line", ["", "   ", '{"Event":"a"} junk', "[1]", "7", '{"Event":"a"},{"Event":"b"}', '{"Event'])
def test_log_lines_that_are_not_objects_fail(spark, line):
    rows = spark.createDataFrame([("x", 1, '{"Event":"a"}'), ("x", 2, line)], "log string, line_no bigint, line string")
    for report in (runstats.log_event_counts, runstats.run_statistics):
        with pytest.raises(Exception):
            report(eventlogs.event_lines_table(rows)).collect()


def test_average_of_nothing_is_one_null_line(spark, scratch):
    for name, text in (("e", "1,t,0\n"), ("t", "u,x,1,a,b,c\n"), ("a", "a,n\n")):
        with open(os.path.join(scratch, name), "w") as fh:
            fh.write(text)
    e, t, a, out = (os.path.join(scratch, n) for n in ("e", "t", "a", "out"))
    for resolve in ("join", "lookup"):
        assert [r[0] for r in artists.avg_tracks_per_artist_csv(spark, e, t, a, out, resolve).collect()] == [None]
        assert [r[0] for r in spark.read.text(out).collect()] == ["NULL"]


def test_newest_version_wins_across_a_clock_change(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.sql("""select 1L pid, n name, 1 num_followers, m modified_at, 1 num_tracks, n slice_file from values
            ('old', timestamp_ntz'2020-03-08 02:50:00'), ('new', timestamp_ntz'2020-03-08 03:10:00') as t(n, m)""")
        assert exports.latest_versions(rows).first()["name"] == "new"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_an_empty_first_merge_leaves_a_readable_table(spark, data_dir, scratch):
    rows = tb.load(spark, os.path.join(data_dir, "sf0.001"), "slice_playlists")
    target = os.path.join(scratch, "table")
    assert library.upsert_into_table(spark, rows.where("false"), target).count() == 0
    assert library.upsert_into_table(spark, rows, target).count() == rows.select("pid").distinct().count()


def write(folder, name, content):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as fh:
        json.dump(content, fh)


def test_near_duplicate_search_finds_close_pairs(spark):
    rng = random.Random(12)
    sets = {}
    for i in range(120):
        base = set(rng.sample(range(400), 20))
        sets[f"a{i:03}"] = base
        sets[f"b{i:03}"] = set(rng.sample(sorted(base), 16)) | set(rng.sample(range(400), 2))
    entries = spark.createDataFrame([(str(p), t, 0) for t, s in sets.items() for p in s],
                                    "pid string, track_uri string, pos int")
    found = {(r["track_a"], r["track_b"]) for r in lsh.similar_tracks(entries).collect()}
    close = {(a, b) for a in sets for b in sets
             if a < b and len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.5}
    assert found <= close and len(found) >= 0.95 * len(close)


def test_command_line_values_have_the_job_types():
    assert typed_params(library.normalize_library, ["lenient=False"]) == {"lenient": False}
    assert typed_params(artists.sampled_avg_tracks_per_artist, ["fraction=0.5", "seed=3"]) == {"fraction": 0.5, "seed": 3}
