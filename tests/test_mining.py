"""Frequent sets, rules, graph measures and sketches against brute force."""

import collections
import itertools
import os

import numpy as np
import pytest

from colisten.operators import graph, popularity
from colisten.sources import tables as tb


@pytest.fixture(scope="module")
def small(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    entries = tb.valid_entries(spark, root)
    rows = [(r["pid"], r["track_uri"]) for r in entries.collect()]
    transactions = collections.defaultdict(set)
    for pid, track in rows:
        transactions[pid].add(track)
    return entries, [frozenset(s) for s in transactions.values()], rows


def brute_frequent(transactions, need):
    counts = collections.Counter(t for s in transactions for t in s)
    level = {frozenset([t]): c for t, c in counts.items() if c >= need}
    found = dict(level)
    while level:
        items = sorted({t for s in level for t in s})
        candidates = {a | {t} for a in level for t in items if t not in a}
        candidates = {c for c in candidates if all(c - {x} in level for x in c)}
        level = {}
        for c in candidates:
            n = sum(1 for s in transactions if c <= s)
            if n >= need:
                level[c] = n
        found.update(level)
    return found


def test_components_match_union_find(spark, small):
    entries, transactions, _ = small
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s in transactions:
        members = sorted(s)
        for t in members[1:]:
            a, b = find(members[0]), find(t)
            if a != b:
                parent[max(a, b)] = min(a, b)
        find(members[0])
    groups = collections.defaultdict(list)
    for t in list(parent):
        groups[find(t)].append(t)
    expected = {t: min(g) for g in groups.values() for t in g}
    got = {r["track_uri"]: r["component"] for r in graph.connected_components(entries).collect()}
    assert got == expected


def test_components_on_separate_groups(spark):
    # Two separate groups of made-up playlists, linked inside each only.
    rows = [("1", "b", 0), ("1", "c", 1), ("2", "c", 0), ("2", "d", 1), ("3", "x", 0), ("4", "z", 0),
            ("4", "y", 1), ("5", "y", 0)]
    entries = spark.createDataFrame(rows, "pid string, track_uri string, pos int")
    got = {r["track_uri"]: r["component"] for r in graph.connected_components(entries).collect()}
    assert got == {"b": "b", "c": "b", "d": "b", "x": "x", "y": "y", "z": "y"}


def test_pagerank_matches_dense_power_iteration(spark, small):
    entries, transactions, _ = small
    nodes = sorted({t for s in transactions if len(s) >= 2 for t in s})
    index = {t: i for i, t in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for s in transactions:
        for a, b in itertools.permutations(sorted(s), 2):
            weights[index[a], index[b]] += 1
    step = weights / weights.sum(axis=1, keepdims=True)
    rank = np.full(len(nodes), 1.0 / len(nodes))
    for _ in range(500):
        rank = 0.15 / len(nodes) + 0.85 * rank @ step
    got = {r["track_uri"]: r["rank"] for r in graph.pagerank(entries).collect()}
    assert set(got) == set(nodes)
    assert sum(got.values()) == pytest.approx(1.0)
    for t, i in index.items():
        assert got[t] == pytest.approx(rank[i], rel=1e-6, abs=1e-12)


def test_pagerank_settles_in_few_rounds(spark):
    # Two made-up groups of playlists with a single track in common: walks cross over rarely.
    rows = [(f"{side}{p}", f"{side}{(p + i) % 12}", i) for side in "ab" for p in range(12) for i in range(3)]
    entries = spark.createDataFrame([*rows, ("both", "a0", 0), ("both", "b0", 1)], "pid string, track_uri string, pos int")
    ranks = {r["track_uri"]: r["rank"] for r in graph.pagerank(entries, max_iterations=20).collect()}
    assert sum(ranks.values()) == pytest.approx(1.0)
    assert ranks["a0"] == pytest.approx(ranks["b0"]) and ranks["a0"] == max(ranks.values())


def test_sketches_within_tolerance(spark, small):
    entries, transactions, rows = small
    exact = collections.defaultdict(set)
    for pid, track in rows:
        exact[track].add(pid)
    for r in popularity.approx_track_reach(entries).collect():
        assert abs(r["playlists_est"] - len(exact[r["track_uri"]])) <= 0.05 * len(exact[r["track_uri"]])
    lengths = sorted(collections.Counter(pid for pid, _ in rows).values())
    total = len(lengths)
    for r in popularity.approx_length_quantiles(entries).collect():
        ranks = [i + 1 for i, v in enumerate(lengths) if v == r["length"]]
        assert ranks and any(abs(k - r["q"] * total) <= 0.01 * total + 1 for k in ranks)


def test_lsh_links_are_exact_and_join_identical_sets(spark, small):
    from colisten.operators import lsh

    entries, _, rows = small
    sets = collections.defaultdict(set)
    for pid, track in rows:
        sets[track].add(pid)
    links = lsh.similar_tracks(entries, threshold=0.5).collect()
    for r in links:
        a, b = sets[r["track_a"]], sets[r["track_b"]]
        assert r["track_a"] < r["track_b"]
        assert r["shared"] == len(a & b)
        assert r["jaccard"] == pytest.approx(len(a & b) / len(a | b))
        assert r["jaccard"] >= 0.5
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for r in links:
        ra, rb = find(r["track_a"]), find(r["track_b"])
        if ra != rb:
            parent[ra] = rb
    by_set = collections.defaultdict(list)
    for track, pids in sets.items():
        by_set[frozenset(pids)].append(track)
    for group in by_set.values():
        assert len({find(t) for t in group}) == 1


def test_lsh_on_made_up_tracks(spark):
    from colisten.operators import lsh

    # Made-up memberships: x and y share all playlists, z shares one of four.
    rows = [(str(p), t, 0) for p in range(1, 5) for t in ("x", "y")] + [("1", "z", 0), ("9", "z", 0)]
    entries = spark.createDataFrame(rows, "pid string, track_uri string, pos int")
    got = [(r["track_a"], r["track_b"], r["jaccard"]) for r in lsh.similar_tracks(entries).collect()]
    assert got == [("x", "y", 1.0)]
