"""Flattening slice files into the four library tables."""

import os

import pytest
from colisten.plans import library as jobs

from fixtures import PLAYLISTS
from slices_fixture import write_slice


def table_sizes(rows):
    sizes = {}
    for r in rows.collect():
        sizes[r["table_name"]] = sizes.get(r["table_name"], 0) + 1
    return sizes


def test_written_files_are_sorted_and_round_trip(spark, scratch):
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    write_slice(src, "s.json")
    out = os.path.join(scratch, "out")
    jobs.normalize_library_files(spark, src, out)
    playlists = open_single_csv(os.path.join(out, "playlists.csv"))
    assert [line.split(",")[0] for line in playlists] == ["1", "2", "3", "4", "5", "10"]
    tracks = open_single_csv(os.path.join(out, "tracks.csv"))
    assert [line.split(",")[1] for line in tracks] == ["Five", "Four", "One", "Three", "Two"]
    lenient_out = os.path.join(scratch, "lenient")
    jobs.normalize_library_files(spark, src, lenient_out, lenient=True)
    artists = open_single_csv(os.path.join(lenient_out, "artists.csv"))
    assert artists[0] == "uri,name"
    assert '"Bo, Jr"' in artists[1:][1]
    assert len([p for p in PLAYLISTS]) == len(open_single_csv(os.path.join(lenient_out, "playlists.csv"))) - 1


def test_returned_rows_are_the_written_ones(spark, scratch):
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    write_slice(src, "s.json")
    rows = jobs.normalize_library_files(spark, src, os.path.join(scratch, "out"), lenient=True)
    assert "Aggregate" not in rows._jdf.queryExecution().optimizedPlan().toString()
    assert table_sizes(rows)["playlists"] == len(PLAYLISTS)


def open_single_csv(folder):
    parts = [p for p in os.listdir(folder) if p.startswith("part-") and p.endswith(".csv")]
    assert len(parts) == 1
    with open(os.path.join(folder, parts[0]), encoding="utf-8") as fh:
        return fh.read().splitlines()


def test_json_to_csv_to_average(spark, scratch):
    import glob as globmod

    from colisten.plans import artists as artist_jobs

    src = os.path.join(scratch, "src")
    os.makedirs(src)
    write_slice(src, "s.json")
    out = os.path.join(scratch, "library")
    jobs.normalize_library_files(spark, src, out)

    def part(name):
        return globmod.glob(os.path.join(out, f"{name}.csv", "part-*.csv"))

    result = artist_jobs.avg_tracks_per_artist_csv(
        spark, part("entries"), part("tracks"), part("artists"), os.path.join(scratch, "avg"))
    assert result.first()["result"] == pytest.approx(29 / 15)
    written = [p for p in os.listdir(os.path.join(scratch, "avg")) if p.startswith("part-")]
    assert len(written) == 1
