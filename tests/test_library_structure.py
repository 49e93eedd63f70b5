"""Cores, sequences, similar names, reach sketches and canonical tracks against plain searches.

All playlists and names are made up for the tests.
"""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from colisten.operators import cores
from colisten.operators.canonical import canonical_tracks
from colisten.operators.cores import core_tracks
from colisten.operators.names import similar_artist_names, similar_names
from colisten.operators.reach import add_reach_summaries, track_reach
from colisten.operators.sequences import frequent_track_sequences

ENTRIES = "pid bigint, pos int, track_uri string"


def made_up_playlists(seed, playlists, tracks, longest):
    rng = random.Random(seed)
    return [[f"t{min(rng.randrange(tracks), rng.randrange(tracks))}" for _ in range(rng.randrange(1, longest))]
            for _ in range(playlists)]


def entries(spark, playlists):
    return spark.createDataFrame([(p, i, uri) for p, uris in enumerate(playlists) for i, uri in enumerate(uris)], ENTRIES)


def peeled(playlists):
    """Remove the node with the fewest partners, one at a time."""
    partners = defaultdict(set)
    for p, uris in enumerate(playlists):
        for uri in uris:
            partners[p].add(uri)
            partners[uri].add(p)
    core, reached = {}, 0
    while partners:
        node = min(partners, key=lambda n: len(partners[n]))
        reached = max(reached, len(partners[node]))
        core[node] = reached
        for other in partners.pop(node):
            partners[other].discard(node)
    return {node: k for node, k in core.items() if isinstance(node, str)}


def test_cores_match_one_removal_after_another(spark):
    playlists = made_up_playlists(1, 40, 30, 14)
    rows = entries(spark, playlists).unionByName(spark.createDataFrame([(1, 99, None)], ENTRIES))
    got = {r["track_uri"]: r["core"] for r in core_tracks(rows).collect()}
    assert got == peeled(playlists)
    assert len(set(got.values())) > 2
    assert core_tracks(rows.where("false")).collect() == []


def test_rounds_of_the_core_search_store_numbers_and_no_names(spark, monkeypatch):
    stored, write = [], cores.materialize
    monkeypatch.setattr(cores, "materialize", lambda df, name: stored.append((name, df.dtypes)) or write(df, name))
    core_tracks(entries(spark, made_up_playlists(1, 10, 8, 5)))
    rounds = [dict(dtypes) for name, dtypes in stored if name == "cores-tracks"]
    assert rounds and all("string" not in kinds.values() for kinds in rounds)


def occurs(sequence, playlist):
    rest = iter(playlist)
    return all(track in rest for track in sequence)


def test_sequences_match_a_search_by_length(spark):
    playlists = [p + p[:2] for p in made_up_playlists(2, 30, 8, 9)]
    least, found, level = 6, {}, [()]
    while level:
        longer = [s + (t,) for s in level for t in sorted({t for p in playlists for t in p})]
        support = {s: sum(occurs(s, p) for p in playlists) for s in longer}
        level = [s for s, n in support.items() if n >= least]
        found.update({s: support[s] for s in level if len(s) > 1})
    got = {tuple(r["tracks"]): r["playlists"] for r in frequent_track_sequences(entries(spark, playlists), 0.2, 1).collect()}
    assert got == found
    assert any(len(set(s)) < len(s) for s in got) and any(len(s) > 2 for s in got)
    assert frequent_track_sequences(entries(spark, playlists).where("false")).collect() == []


@pytest.mark.parametrize("threshold", [0.5, 0.7])
def test_similar_names_match_a_comparison_of_all(spark, threshold):
    rng = random.Random(3)
    names = ["the " + "".join(rng.choices("abcd ", k=rng.randrange(9))) for _ in range(120)]
    names += ["x", "xy", "X ", "Ａlpha  beta", "alpha beta!", "Straße", "STRASSE 1", "  "]
    rows = [(f"uri{i % 90}", name) for i, name in enumerate(names)]
    uris = defaultdict(set)
    for uri, name in rows:
        key = " ".join(name.replace("Ａ", "A").casefold().split())
        if key:
            uris[key].add(uri)
    pieces = {k: {k[i:i + 3] for i in range(max(1, len(k) - 2))} for k in uris}
    expected = {}
    for a in uris:
        for b in uris:
            likeness = len(pieces[a] & pieces[b]) / len(pieces[a] | pieces[b])
            if a < b and likeness >= threshold:
                expected[a, b] = (likeness, sorted(uris[a]), sorted(uris[b]))
    got = similar_artist_names(spark.createDataFrame(rows, "artist_uri string, artist_name string"), threshold).collect()
    assert len(got) == len(expected) > 20
    assert {(r["name_a"], r["name_b"]): tuple(r)[2:] for r in got} == expected


def test_only_similar_names_leave_the_comparison(spark):
    names = spark.createDataFrame([("made up one",), ("made up two",), ("other",)], "name string")
    plan = similar_names(names)._jdf.queryExecution().optimizedPlan().toString()
    # Pairs that merely share a piece aren't gathered to make them distinct.
    assert "Join" in plan and "Aggregate [name_a" not in plan


def test_reach_comes_from_stored_sketches(spark, scratch):
    # Track "hit" is in every playlist, which are found in several files; "rare" in one.
    listed = spark.range(30_000).select(
        F.explode(F.array(F.lit("old.a"), F.lit("old.b"))).alias("slice_file"), F.col("id").alias("pid"),
        F.when(F.col("id") == 7, F.array(F.lit("hit"), F.lit("rare"), F.lit(None))).otherwise(F.array(F.lit("hit"), F.lit("hit")))
        .alias("uris"))
    rows = listed.select("slice_file", "pid", F.transform("uris", lambda u: F.struct(u.alias("track_uri"))).alias("tracks"))
    add_reach_summaries(rows, scratch)
    newer = rows.where("slice_file = 'old.a'").withColumns({"slice_file": F.lit("new.c"), "pid": F.col("pid") + 20_000})
    for _ in range(2):      # the same file again changes nothing
        add_reach_summaries(newer, scratch)
    choices = {"all": [""], "old": ["old."], "both": ["old.b", "new.c"], "none": ["missing"]}
    got = {(r["choice"], r["track_uri"]): r["playlists_est"] for r in track_reach(spark, scratch, choices).collect()}
    exact = {("all", "hit"): 50_000, ("all", "rare"): 2, ("old", "hit"): 30_000, ("old", "rare"): 1,
             ("both", "hit"): 50_000, ("both", "rare"): 2}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - n) <= 0.05 * n for k, n in exact.items())


def test_canonical_tracks_never_mix_attributes(spark):
    element = "struct<track_uri: string, track_name: string, duration_ms: int, artist_uri: string, album_uri: string, album_name: string>"
    votes = [("t", "", 1, "a", "b", "c")] * 3 + [("t", " A", 2, "x", "b", "c"), ("t", "B\t", 1, "a", "b", "c"), ("t", "B", 1, "a", "b", "c"),
             ("u", "U", 5, "a", "b", ""), ("u", None, 5, "a", "b", "c"), (None, "U", 5, "a", "b", "c")]
    rows = spark.createDataFrame([(votes,)], f"tracks array<{element}>")
    flat = spark.createDataFrame([("t", "A", 2, "x", "b", "c"), ("v", "V", 1, "a", "b", "c")], element[7:-1])
    assert {tuple(r) for r in canonical_tracks(rows, flat).collect()} == {
        ("t", "A", 2, "x", "b", "c", 2, 3), ("u", "U", 5, "a", "b", "", 1, 1), ("v", "V", 1, "a", "b", "c", 1, 1)}
