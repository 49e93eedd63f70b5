"""Suffix order and removed bytes against brute force over made-up texts."""

import random
from collections import Counter

import pandas as pd

from colisten.llm import suffix_dedup as sd


def test_suffix_array_is_sorted():
    rng = random.Random(7)
    for letters in (1, 2, 3, 20):
        for _ in range(300):
            text = [rng.randint(1, letters) for _ in range(rng.randrange(40))]
            assert sd.suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def brute(texts):
    raws = [(t or "").encode() for t in texts]
    seen = Counter(r[i:i + 200] for r in raws for i in range(len(r) - 199))
    for r in raws:
        gone = [False] * len(r)
        for i in range(len(r) - 199):
            if seen[r[i:i + 200]] > 1:
                gone[i:i + 200] = [True] * 200
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        yield len(r), sum(gone), spans, bytes(b for b, g in zip(r, gone) if not g)


def test_removed_bytes_match_brute_force(spark):
    rng = random.Random(3)
    text = lambda n: "".join(rng.choices("abcdé ", k=n))
    passages = [text(k) for k in (150, 190, 230, 400, 900)]
    texts = [None, "", "x" * 199, "y" * 450, text(1000) * 2]
    for _ in range(40):
        texts.append(text(rng.randrange(300)) + rng.choice(passages)[rng.randrange(60):] + text(rng.randrange(300)))
    texts += [texts[9], texts[9]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"]))
           for r in sd.remove_repeated_bytes(docs).collect()}
    assert got == dict(enumerate(brute(texts)))
    assert sd.remove_repeated_bytes(docs.where("false")).collect() == []


def test_rows_with_null_and_repeated_ids(spark):
    rng = random.Random(5)
    text = lambda n: "".join(rng.choices("abcdefgh \U0001f600\x00", k=n))
    shared, alone = text(300), text(700)
    rows = [(None, shared + text(90)), (None, text(80) + shared), (1, alone), (1, None), (2, text(250)), (2, "")]
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, gram string, spans int")
    got = sorted((r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"]))
                 for r in sd.remove_repeated_bytes(docs).collect())
    assert got == sorted(brute([t for _, t in rows]))


def test_groups_stay_whole_across_chunks(monkeypatch):
    monkeypatch.setattr(sd, "CHUNK_FRAGMENTS", 3)
    anchor = bytes(range(72))
    same, other = anchor + b"s" * 128, anchor + b"t" * 128
    group = enumerate([same, other, same, other, other[:-1] + b"u"])
    rows = pd.DataFrame([(gram, i, 0, raw) for i, raw in group for gram in (4, 5, 6)],
                        columns=["gram", "whole", "before", "raw"]).sort_values("gram", kind="stable")
    found = pd.concat(sd._judge(rows[i:i + 2] for i in range(0, len(rows), 2)))
    assert found.values.tolist() == [[gram, i, 0, 1] for gram in (4, 5, 6) for i in range(4)]
