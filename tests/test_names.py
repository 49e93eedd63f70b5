"""Track names that collide after Unicode, case and white-space normalisation."""

import os
import re
import unicodedata
from collections import defaultdict

from colisten.operators import cleaning
from colisten.sources import tables as tb


def key(name):
    return re.sub(r"\s+", " ", unicodedata.normalize("NFKC", name).casefold()).strip()


def test_name_collisions_match_python(spark, data_dir):
    for scale in ("sf0.001", "sf0.01"):
        tracks = tb.valid_tracks(spark, os.path.join(data_dir, scale))
        groups = defaultdict(set)
        for r in tracks.select("track_uri", "track_name").collect():
            k = key(r["track_name"])
            if k:
                groups[k].add(r["track_uri"])
        expected = {k: sorted(v) for k, v in groups.items() if len(v) >= 2}
        got = {r["name_key"]: list(r["track_uris"]) for r in cleaning.duplicate_names(tracks).collect()}
        assert got == expected


def test_case_accents_and_spacing_do_not_matter(spark):
    # Names made up for the test: one title in four spellings, one different title.
    composed = "Café  Blue"
    decomposed = "CAFÉ blue"
    rows = [("u1", composed), ("u2", decomposed), ("u3", " café\tblue "), ("u4", "Cafe Blue"),
            ("u5", "   ")]
    df = spark.createDataFrame(rows, "track_uri string, track_name string")
    got = [(r["name_key"], list(r["track_uris"])) for r in cleaning.duplicate_names(df).collect()]
    assert got == [("café blue", ["u1", "u2", "u3"])]
