"""Properties on random small libraries, checked against plain Python.

The libraries are generated: playlists with repeated tracks, repeated
track and artist keys, orphan entries and tracks without artists.
"""

from collections import Counter, defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from colisten.operators import artists as art

TRACK_IDS = [f"t{i}" for i in range(6)]
ARTIST_IDS = ["a0", "a1", "a2"]

libraries = st.fixed_dictionaries({
    "entries": st.lists(st.tuples(st.sampled_from(["1", "2", "3", "4"]), st.sampled_from(TRACK_IDS)),
                        min_size=0, max_size=25),
    "tracks": st.lists(st.tuples(st.sampled_from(TRACK_IDS[:5]), st.sampled_from(ARTIST_IDS)),
                       min_size=1, max_size=7),
    "artists": st.lists(st.sampled_from(ARTIST_IDS[:2] + ["a9"]), min_size=1, max_size=4),
})

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def frames(spark, lib):
    entries = spark.createDataFrame([(p, t, i) for i, (p, t) in enumerate(lib["entries"])],
                                    "pid string, track_uri string, pos int")
    tracks = spark.createDataFrame([(t, "n" + t, 1, a, "b", "B") for t, a in lib["tracks"]],
                                   "track_uri string, track_name string, duration_ms int, "
                                   "artist_uri string, album_uri string, album_name string")
    artists = spark.createDataFrame([(a, "n" + a) for a in lib["artists"]],
                                    "artist_uri string, artist_name string")
    return entries, tracks, artists


def brute_average(lib, resolve):
    counts = defaultdict(Counter)
    for pid, t in lib["entries"]:
        if resolve == "join":
            for tt, a in lib["tracks"]:
                if tt == t:
                    for aa in lib["artists"]:
                        if aa == a:
                            counts[pid][a] += 1
        else:
            candidates = [a for tt, a in lib["tracks"] if tt == t]
            if candidates and min(candidates) in lib["artists"]:
                counts[pid][min(candidates)] += 1
    ratios = [sum(c.values()) / len(c) for c in counts.values() if c]
    return sum(ratios) / len(ratios) if ratios else None


@SETTINGS
@given(lib=libraries)
def test_average_matches_brute_force(spark, lib):
    entries, tracks, artists = frames(spark, lib)
    for resolve in ("join", "lookup"):
        got = art.avg_tracks_per_artist(entries, tracks, artists, resolve).first()["result"]
        expected = brute_average(lib, resolve)
        if expected is None:
            assert got is None
        else:
            assert got == pytest.approx(expected)


@SETTINGS
@given(lib=libraries)
def test_answers_do_not_depend_on_partitioning(spark, lib):
    entries, tracks, artists = frames(spark, lib)
    one = art.avg_tracks_per_artist(entries.coalesce(1), tracks, artists).first()["result"]
    many = art.avg_tracks_per_artist(entries.repartition(7), tracks.repartition(3), artists).first()["result"]
    assert one == many or (one is not None and many == pytest.approx(one))
