"""Packing: exact round trip to the tokenizer's ids, and tight bounds."""

import os
import random
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from colisten.llm import packing


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def made_up():
    rng = random.Random(2)
    texts = [None, "", "Don't <|endoftext|> I'M 12x3 ΑΣ ΣΑΣ\x85a\x0bb\x1cc éx É.", "long " * 5000, "same", "same"]
    return texts + [" ".join("".join(rng.choices("aeiorstnÉß,.", k=6)) for _ in range(rng.randrange(300)))
                    for _ in range(150)]


def test_sequences_hold_every_id_once(spark, tokenizer_path):
    texts = made_up()
    docs = spark.createDataFrame([(i // 2, t) for i, t in enumerate(texts)], "doc_id long, text string")
    packed = packing.pack_documents(docs, tokenizer_path, capacity=512).cache()
    rows = packed.collect()
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = [(i // 2, tokenizer.encode(t or "", add_special_tokens=False).ids + [0]) for i, t in enumerate(texts)]
    pieces = [(i, p, ids[p * 512:(p + 1) * 512]) for i, ids in expected for p in range(-(-len(ids) // 512))]
    got = [(r["doc_id"], r["piece"], np.frombuffer(r["ids"], "<u4").tolist()) for r in rows]
    assert sorted(got) == sorted(pieces)
    assert all(r["length"] == len(r["ids"]) // 4 and r["start"] == 512 * r["piece"] for r in rows)
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"], bytes(r["ids"])))
    for parts in by_sequence.values():
        at = 0
        for offset, length, _ in sorted(parts):
            assert offset == at
            at += length
        assert at <= 512
    assert len(by_sequence) <= packing.lower_bound(np.array([len(p[2]) for p in pieces]), 512) + 1
    whole = {r["sequence_id"]: bytes(r["ids"]) for r in packing.sequences(packed).collect()}
    assert whole == {s: b"".join(p[2] for p in sorted(parts)) for s, parts in by_sequence.items()}


def test_groups_exchange_until_few_sequences_are_open(spark):
    rng = random.Random(8)
    lengths = [rng.choice([rng.randrange(1, 100), rng.randrange(40, 70)]) for _ in range(3000)]
    pieces = spark.createDataFrame(list(enumerate(lengths)), "key long, length long")
    rows = packing.assign_sequences(pieces, 100, group_pieces=300).collect()
    assert sorted(r["key"] for r in rows) == list(range(3000))
    used = {}
    for r in rows:
        used.setdefault(r["sequence_id"], []).append((r["offset"], lengths[r["key"]]))
    assert all(sum(n for _, n in parts) <= 100 for parts in used.values())
    alone = len(packing.best_fit_decreasing(np.array(lengths), 100)[2])
    assert packing.lower_bound(np.array(lengths), 100) <= len(used) <= 1.01 * alone


def test_lower_bound_never_exceeds_the_minimum():
    def fits(sizes, bins, capacity):
        def place(i, room):
            return i == len(sizes) or any(
                room[b] >= sizes[i] and place(i + 1, room[:b] + [room[b] - sizes[i]] + room[b + 1:])
                for b in range(bins))
        return place(0, [capacity] * bins)

    for sizes in combinations([1, 2, 3, 4, 5, 6, 6, 7, 9], 6):
        least = next(n for n in range(1, 7) if fits(sorted(sizes, reverse=True), n, 10))
        assert packing.lower_bound(np.array(sizes), 10) <= least
    assert packing.lower_bound(np.array([6, 6, 6]), 10) == 3


def test_empty_table(spark, tokenizer_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(docs, tokenizer_path).collect() == []
