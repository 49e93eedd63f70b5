"""Track communities reach the modularity of planted groups."""

from itertools import combinations

from colisten.operators import communities
from colisten.operators.communities import track_communities

# Made-up playlists: two tastes of five tracks each, one playlist that mixes them,
# a repeated entry, and a track that is always alone.
A, B = ["a1", "a2", "a3", "a4", "a5"], ["b1", "b2", "b3", "b4", "b5"]
LISTS = [*combinations(A, 3), *combinations(B, 3), ("a1", "b1"), ("a2", "a2", "a3"), ("lone", "lone")]


def modularity(lists, community):
    weight, inside, degree = 0, 0, {}
    for tracks in lists:
        for a, b in combinations(sorted(set(tracks)), 2):
            weight += 1
            inside += community[a] == community[b]
            for t in (a, b):
                degree[community[t]] = degree.get(community[t], 0) + 1
    return inside / weight - sum((d / (2 * weight)) ** 2 for d in degree.values())


def entries(spark, lists):
    return spark.createDataFrame([(p, i, t) for p, tracks in enumerate(lists) for i, t in enumerate(tracks)],
                                 "pid long, pos int, track_uri string")


def test_planted_groups_are_found(spark):
    found = {r["track_uri"]: r["community"] for r in track_communities(entries(spark, LISTS)).collect()}
    planted = {**dict.fromkeys(A, "a1"), **dict.fromkeys(B, "b1"), "lone": "lone"}
    assert found.keys() == planted.keys()
    assert found["lone"] == "lone"
    assert modularity(LISTS, found) >= 0.8 * modularity(LISTS, planted)
    for community in set(found.values()):
        assert community == min(t for t, c in found.items() if c == community)


def test_without_links_every_track_is_alone(spark):
    rows = track_communities(entries(spark, [("x",), ("y", "y")])).collect()
    assert sorted(tuple(r) for r in rows) == [("x", "x"), ("y", "y")]
    assert track_communities(entries(spark, [("x",)]).limit(0)).count() == 0


def test_turns_store_numbers_and_no_names(spark, monkeypatch):
    stored, write = [], communities.materialize
    monkeypatch.setattr(communities, "materialize", lambda df, name: stored.append((name, df.dtypes)) or write(df, name))
    track_communities(entries(spark, LISTS))
    turns = [dict(dtypes) for name, dtypes in stored if name == "communities-nodes"]
    assert turns and all("string" not in kinds.values() for kinds in turns)
