"""Incremental slice ingest: stops and restarts neither repeat nor skip files."""

import os
from colisten.plans import ingest

from fixtures import PLAYLISTS
from slices_fixture import write_slice


def test_file_names_with_glob_characters(spark, scratch):
    src, work, out = (os.path.join(scratch, n) for n in ("src", "work", "out"))
    os.makedirs(src)
    write_slice(src, "mix [live] {1}.json", PLAYLISTS[:2])
    write_slice(src, "plain.json", PLAYLISTS[2:])
    assert ingest.ingest_new_files(spark, src, work) == ["mix [live] {1}.json", "plain.json"]
    sizes = {}
    for r in ingest.merge_parts(spark, work, out).collect():
        sizes[r["table_name"]] = sizes.get(r["table_name"], 0) + 1
    assert sizes == {"playlists": 6, "tracks": 5, "artists": 3, "entries": 15}


def test_merge_before_any_file_is_empty(spark, scratch):
    assert ingest.merge_parts(spark, os.path.join(scratch, "work"), os.path.join(scratch, "out")).count() == 0
