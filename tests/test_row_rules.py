"""Row rules of the flat tables, from CSV files and from stored fields."""

import os

from colisten.operators import cleaning
from colisten.schemas import ENTRY_FIELDS, PLAYLIST_FIELDS, TRACK_FIELDS
from colisten.sources import flat

from fixtures import fields_df

# Awkward tracks.csv lines, made up for the test, with the rows each keeps.
AWKWARD_TRACKS = "\n".join([
    "t1,One,100,a1,b1,Alb",
    " t2 , Two , 200 ,a1,b1,Alb",
    "t3,Three,300,a2,b2,Alb,extra",
    "t4,Four,400,a3",
    "t5,Five,abc,a2,b2,Alb",
    "t6,Six,,a2,b2,Alb",
    "t7,Seven,700,a2,b2,",
    "t8,,800,a2,b2,Alb",
    't9,"Hi, there",900,a2,b2,Alb',
    "t11,Big,2147483648,a2,b2,Alb",
    "t12,Frac,1.5,a2,b2,Alb",
    "uri,name,duration,artistUri,albumUri,albumName",
    "",
    't13,Q,1300,a2,b2,""',
    "\tt14\t,Tab,+14,a2,b2,Alb",
    "t15,Neg,-15,a2,b2, ",
]) + "\n"


def test_tracks_csv_rules(spark, scratch):
    path = os.path.join(scratch, "tracks.csv")
    with open(path, "w") as fh:
        fh.write(AWKWARD_TRACKS)
    rows = sorted(tuple(r) for r in flat.read_tracks_csv(spark, path).collect())
    assert rows == sorted([
        ("t1", "One", 100, "a1", "b1", "Alb"),
        ("t2", "Two", 200, "a1", "b1", "Alb"),
        ("t3", "Three", 300, "a2", "b2", "Alb"),
        ("t8", "", 800, "a2", "b2", "Alb"),
        ("t9", "Hi, there", 900, "a2", "b2", "Alb"),
        ("t14", "Tab", 14, "a2", "b2", "Alb"),
        ("t15", "Neg", -15, "a2", "b2", ""),
    ])


def test_rows_do_not_depend_on_selected_columns(spark, scratch):
    path = os.path.join(scratch, "tracks.csv")
    with open(path, "w") as fh:
        fh.write(AWKWARD_TRACKS)
    df = flat.read_tracks_csv(spark, path)
    assert df.select("track_uri").count() == df.count() == 7


def test_stored_fields_follow_the_same_rules(spark):
    rows = [
        ("50", "name", "1"),
        (" 51\t", " padded ", " 2 "),
        ("52", "", "3"),
        ("53", "short", None),
        ("54", "empty last", ""),
        ("55", "fraction", "1.5"),
        ("56", "big", "99999999999"),
        ("pid", "name", "numFollowers"),
        ("", "", "0"),
    ]
    df = flat.clean_playlists(fields_df(spark, rows, PLAYLIST_FIELDS))
    assert sorted(tuple(r) for r in df.collect()) == sorted([
        ("50", "name", 1), ("51", "padded", 2), ("52", "", 3), ("", "", 0)])


def test_rejected_rows_account_for_every_row(spark):
    rows = [
        ("50", "t", "0"),
        ("50", "t", "x"),
        ("51", "t", None),
        ("52", "t", ""),
        ("53", None, None),
        ("pid", "trackUri", "pos"),
        ("54", "t", " -3 "),
    ]
    fields = fields_df(spark, rows, ENTRY_FIELDS)
    kept = flat.clean_entries(fields).count()
    rejected = flat.rejected_rows(fields, flat.ENTRIES).collect()
    assert kept + len(rejected) == len(rows)
    reasons = sorted((r["f1"], r["reason"]) for r in rejected)
    assert reasons == [("50", "bad_int"), ("51", "short"), ("52", "short"), ("53", "short"),
                       ("pid", "bad_int")]
    assert all(r["f4"] is None for r in rejected)


def test_artists_header_survives_and_blank_name_becomes_empty(spark, scratch):
    path = os.path.join(scratch, "artists.csv")
    with open(path, "w") as fh:
        fh.write("uri,name\na1,Ann\na2,  \na3,\na4\n\"a5\",\"Bo, Jr\"\n")
    rows = sorted(tuple(r) for r in flat.read_artists_csv(spark, path).collect())
    assert rows == [("a1", "Ann"), ("a2", ""), ("a5", "Bo, Jr"), ("uri", "name")]


def test_csv_middle_empty_field_stays_empty(spark, scratch):
    path = os.path.join(scratch, "tracks.csv")
    with open(path, "w") as fh:
        fh.write("t1,,100,a1,,Alb\n")
    rows = [tuple(r) for r in flat.read_tracks_csv(spark, path).collect()]
    assert rows == [("t1", "", 100, "a1", "", "Alb")]


def test_reader_matches_stored_fields(spark, data_dir):
    from colisten.sources import tables as tb

    root = os.path.join(data_dir, "sf0.001")
    fields = tb.flat_fields(spark, root, "tracks")
    direct = flat.clean_tracks(fields)
    assert direct.count() > 0
    assert set(direct.columns) == set(TRACK_FIELDS)
    assert direct.where("duration_ms IS NULL").count() == 0


def test_stray_quote_and_leading_zeros_stay_text(spark, scratch):
    path = os.path.join(scratch, "tracks.csv")
    with open(path, "w") as fh:
        fh.write('t10,12" Mix,1000,a2,b2,Alb\nt11,Zero,007,a2,b2,007\n')
    rows = sorted(tuple(r) for r in flat.read_tracks_csv(spark, path).collect())
    assert rows == [("t10", '12" Mix', 1000, "a2", "b2", "Alb"), ("t11", "Zero", 7, "a2", "b2", "007")]
    parts = flat.read_csv_parts(spark, path, TRACK_FIELDS).collect()
    assert parts[1]["duration_ms"] == "007"


def test_control_character_fields(spark, scratch):
    # A made-up artists line whose name is a single NUL character.
    path = os.path.join(scratch, "artists.csv")
    with open(path, "w") as fh:
        fh.write("a1,\x00\na2,\x01Bo\x02\n")
    rows = sorted(tuple(r) for r in flat.read_artists_csv(spark, path).collect())
    assert rows == [("a1", ""), ("a2", "Bo")]


def test_quarantine_splits_csv_tables(spark, scratch):
    from colisten.plans import quality

    # Made-up lines: two good entries, a short one, a bad position and the header.
    entries = os.path.join(scratch, "entries.csv")
    with open(entries, "w") as fh:
        fh.write("pid,trackUri,pos\n1,t1,0\n1,t2,1\n2,t3\n2,t4,x\n")
    artists = os.path.join(scratch, "artists.csv")
    with open(artists, "w") as fh:
        fh.write("a1,Ann\na2,\n")
    out = os.path.join(scratch, "out")
    rejected = quality.quarantine_flat_csv(spark, {"entries": entries, "artists": artists}, out)
    got = sorted((r["table_name"], r["f1"], r["reason"]) for r in rejected.collect())
    assert got == [("artists", "a2", "short"), ("entries", "2", "bad_int"), ("entries", "2", "short"),
                   ("entries", "pid", "bad_int")]
    clean = spark.read.schema("pid string, track_uri string, pos int").csv(os.path.join(out, "entries"))
    assert sorted(tuple(r) for r in clean.collect()) == [("1", "t1", 0), ("1", "t2", 1)]


def test_references_are_counted_before_they_meet_the_keys(spark):
    referring = spark.createDataFrame([("gone",)] * 3 + [("here",), ("Here",)], "ref string")
    found = cleaning.orphans(referring, "ref", spark.createDataFrame([("here",)] * 2, "key string"), "key", "made_up")
    assert {tuple(r) for r in found.collect()} == {("made_up", "gone", 3), ("made_up", "Here", 1)}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join LeftAnti") < plan.index("Aggregate")
