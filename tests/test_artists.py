"""Tracks-per-artist averages on the hand-made library and its dirty variants."""

import pytest

from colisten.operators import artists as ops

from fixtures import ARTISTS, PLAYLISTS, TRACKS, library


def result(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]["result"]


def test_average_is_unweighted_mean_of_playlist_ratios(spark):
    entries, tracks, artists = library(spark)
    assert result(ops.avg_tracks_per_artist(entries, tracks, artists)) == pytest.approx(29 / 15)
    assert result(ops.avg_tracks_per_artist(entries, tracks, artists, "lookup")) == pytest.approx(29 / 15)


def test_ratio_per_playlist(spark):
    entries, tracks, artists = library(spark)
    ratios = {r["pid"]: r["ratio"] for r in
              ops.playlist_tracks_per_artist(ops.artist_track_counts(entries, tracks, artists)).collect()}
    assert ratios == pytest.approx({"1": 5.0, "2": 5 / 3, "3": 1.0, "5": 1.0, "10": 1.0})


def test_repeated_track_key_fans_out_only_in_join(spark):
    dirty = TRACKS + [("t2", "Two", "200", "a1", "b9", "Other")]
    entries, tracks, artists = library(spark, tracks=dirty)
    assert result(ops.avg_tracks_per_artist(entries, tracks, artists)) == pytest.approx(2.433333, abs=1e-6)
    assert result(ops.avg_tracks_per_artist(entries, tracks, artists, "lookup")) == pytest.approx(29 / 15)


def test_missing_artist_or_track(spark):
    entries, tracks, artists = library(spark, artists=[a for a in ARTISTS if a[0] != "a3"])
    assert result(ops.avg_tracks_per_artist(entries, tracks, artists)) == pytest.approx(2.0)
    assert result(ops.avg_tracks_per_artist(entries, tracks, artists, "lookup")) == pytest.approx(2.0)
    entries, tracks, artists = library(spark, tracks=[t for t in TRACKS if t[0] != "t2"])
    assert result(ops.avg_tracks_per_artist(entries, tracks, artists)) == pytest.approx(1.533333, abs=1e-6)


def test_no_entries_gives_null(spark):
    empty = [(pid, name, f, []) for pid, name, f, _ in PLAYLISTS]
    entries, tracks, artists = library(spark, playlists=empty)
    assert result(ops.avg_tracks_per_artist(entries, tracks, artists)) is None


def test_enrich_matches_counts(spark):
    dirty_artists = ARTISTS + [("a1", "Ann B")]
    entries, tracks, artists = library(spark, artists=dirty_artists)
    enriched = ops.enrich_entries(entries, tracks, artists)
    by_join = {(r["pid"], r["artist_uri"]): r["count"] for r in
               enriched.groupBy("pid", "artist_uri").count().collect()}
    by_weights = {(r["pid"], r["artist_uri"]): r["count"] for r in
                  ops.artist_track_counts(entries, tracks, artists).collect()}
    assert by_join == by_weights
    assert by_join[("1", "a1")] == 10


def test_lookup_never_fans_out(spark):
    dirty = TRACKS + [("t1", "One", "100", "a0", "b1", "First")]
    entries, tracks, artists = library(spark, tracks=dirty, artists=ARTISTS + [("a0", "Zed")])
    looked = ops.lookup_artists(entries, tracks, artists)
    assert looked.count() == entries.count()
    assert looked.where("artist_uri = 'a0'").count() == 5


def test_sample_keeps_whole_playlists(spark):
    entries, _, _ = library(spark)
    sample = ops.sample_playlists(entries, 0.5).collect()
    kept = {r["pid"] for r in sample}
    full = {pid: len(t) for pid, _, _, t in PLAYLISTS}
    for pid in kept:
        assert sum(1 for r in sample if r["pid"] == pid) == full[pid]


def test_sampled_average_is_the_average_of_the_sample(spark, data_dir):
    import os

    from colisten.sources import tables as tb

    root = os.path.join(data_dir, "sf0.01")
    entries, tracks, artists = (tb.valid_entries(spark, root), tb.valid_tracks(spark, root),
                                tb.valid_artists(spark, root))
    row = ops.sampled_avg_tracks_per_artist(entries, tracks, artists, fraction=0.5).first()
    kept = {r["pid"] for r in ops.sample_playlists(entries, 0.5).select("pid").distinct().collect()}
    sample = entries.where(entries["pid"].isin(sorted(kept)))
    exact = ops.avg_tracks_per_artist(sample, tracks, artists).first()["result"]
    assert row["result"] == pytest.approx(exact)
    matched = ops.playlist_tracks_per_artist(ops.artist_track_counts(sample, tracks, artists)).count()
    assert row["sampled_playlists"] == matched
    full = ops.avg_tracks_per_artist(entries, tracks, artists).first()["result"]
    assert 0.4 * len({r["pid"] for r in entries.select("pid").distinct().collect()}) < len(kept)
    assert abs(row["result"] - full) / full < 0.2
