"""Benchmark matches against a window-by-window search over made-up texts."""

import random
import re

from pyspark.sql import functions as F

from colisten.llm import decontamination as dec

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text):
    return re.findall(WORD, "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute(text, items, n=10):
    doc, hit, found = words(text), set(), set()
    for item, item_text in items:
        w = words(item_text)
        for window in [w[i:i + n] for i in range(max(1, len(w) - n + 1))] if w else []:
            for i in range(len(doc) - len(window) + 1):
                if doc[i:i + len(window)] == window:
                    hit |= set(range(i, i + len(window)))
                    found.add(item)
    return len(doc), len(hit), sorted(map(str, found - {None}))


def made_up(seed=4):
    rng = random.Random(seed)
    vocabulary = ["ab", "Cé", "x1", "é", "the", "of", "q"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([1, 4, 12, 30])))) for i in range(8, 20)]
    items += [(3, None), (4, " ?! "), (5, items[0][1]), (None, "only once here")]
    docs = [None, "", "?", "only, once; HERE!", "monly once here"]
    for _ in range(40):
        text = rng.choices(vocabulary, k=60)
        at = rng.randrange(60)
        docs.append(" ".join(text[:at]) + "\n-" + rng.choice(items)[1].__str__().upper() + "; " + " ".join(text[at:]))
    return list(enumerate(docs)), items


def test_hits_match_brute_force(spark):
    docs, items = made_up()
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("found", F.lit(1))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = {i: brute(t, items) for i, t in docs}
    for part_chars in (dec.PART_CHARS, 200):
        rows = dec.find_items(table, benchmark, part_chars=part_chars).collect()
        got = {r["doc"]["doc_id"]: (r["found"]["n_words"], r["found"]["n_hit"], r["found"]["items"]) for r in rows}
        assert got == expected
    texts = dict(docs)
    for r in rows:
        spans = [texts[r["doc"]["doc_id"]][s["start"]:s["end"]] for s in r["found"]["spans"]]
        assert sum(len(words(s)) for s in spans) == r["found"]["n_hit"]
    clean = dec.drop_contaminated(table, benchmark)
    assert clean.columns == table.columns
    assert {r["doc_id"] for r in clean.collect()} == {i for i, e in expected.items() if not e[1]}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert dec.drop_contaminated(docs, none).count() == 1
    assert dec.drop_contaminated(docs.where("false"), none).count() == 0
