"""Playlists as of some dates against a look at every version, made up for the test."""

import random
from datetime import datetime

from colisten.operators import exports

SCHEMA = "pid bigint, modified_at timestamp_ntz, slice_file string, name string, num_followers int, tracks array<int>"


def test_every_date_shows_the_version_valid_then(spark):
    rng = random.Random(6)
    rows = [(rng.randrange(9), datetime(2015, 1, rng.randrange(1, 20)), f"f{i}", f"name {i}", i, [0] * (i % 4)) for i in range(60)]
    dates = ["2015-01-12", "2015-01-05", "2015-01-05", "2014-12-31", "2015-01-19"]
    expected = set()
    for date in {datetime.fromisoformat(d) for d in dates}:
        for pid in range(9):
            valid = [r for r in rows if r[0] == pid and r[1] <= date]
            if valid:
                best = min((r for r in valid if r[1] == max(v[1] for v in valid)), key=lambda r: r[2])
                expected.add((date, pid, best[1], best[3], best[4], len(best[5])))
    got = [tuple(r) for r in exports.playlists_as_of(spark.createDataFrame(rows, SCHEMA), dates).collect()]
    assert len(got) == len(expected) and set(got) == expected
