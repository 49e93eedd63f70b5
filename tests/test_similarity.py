"""Co-occurrence scores, partners and pairs on the hand-made library."""

import itertools
from collections import Counter

import pytest

from fixtures import PLAYLISTS, library

# Best partner and score per anchor under each of the three scores.
EXPECTED = {
    ("t1", "pairs"): ("t2", 6), ("t1", "entries"): ("t3", 3), ("t1", "playlists"): ("t4", 2),
    ("t2", "pairs"): ("t1", 6), ("t2", "entries"): ("t1", 3), ("t2", "playlists"): ("t1", 1),
    ("t3", "pairs"): ("t1", 3), ("t3", "entries"): ("t1", 1), ("t3", "playlists"): ("t1", 1),
    ("t4", "pairs"): ("t3", 3), ("t4", "entries"): ("t3", 3), ("t4", "playlists"): ("t1", 2),
}


def brute_pairs():
    rows = Counter()
    for pid, _, _, tracks in PLAYLISTS:
        for a, b in itertools.permutations(range(len(tracks)), 2):
            if tracks[a] != tracks[b]:
                rows[(pid, tracks[a], tracks[b])] += 1
    return rows


def test_csv_job_with_unknown_anchor_writes_an_empty_result(spark, scratch):
    import os

    from colisten.plans import similarity as jobs

    entries_csv = os.path.join(scratch, "entries.csv")
    tracks_csv = os.path.join(scratch, "tracks.csv")
    with open(entries_csv, "w") as fh:
        fh.write("1,t1,0\n1,t2,1\n")
    with open(tracks_csv, "w") as fh:
        fh.write("t1,One,100,a1,b1,First\nt2,Two,200,a1,b1,First\n")
    out, text = os.path.join(scratch, "out"), os.path.join(scratch, "text")
    assert jobs.most_similar_track_csv(spark, entries_csv, tracks_csv, out, anchor="nope",
                                       text_out=text).count() == 0
    rows = jobs.most_similar_track_csv(spark, entries_csv, tracks_csv, out, anchor="t1",
                                       count="pairs", text_out=text).collect()
    assert [tuple(r) for r in rows] == [("t1", "One", "t2", "Two", 1)]
    assert [r["value"] for r in spark.read.text(text).collect()] == ["(t1,One,t2,Two,1)"]
