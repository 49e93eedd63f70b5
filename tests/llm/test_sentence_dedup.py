"""Repeated passages against a brute-force search over made-up texts."""

import random

from pyspark.sql import functions as F

from colisten.llm import sentence_dedup as sd
from colisten.llm.text_edits import split_sentences


def sentence(rng, words=8):
    return " ".join("".join(rng.choices("aeinorst", k=4)) for _ in range(words)) + rng.choice([". ", "!\n", "?  "])


def brute(rows):
    seen, result = set(), {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        parts = split_sentences(text or "")
        words = [p.lower().split() for p in parts]
        gone = set()
        for a in range(len(parts)):
            b = a + 2
            while b < len(parts) and sum(map(len, words[a:b])) < 20:
                b += 1
            run = tuple(w for s in words[a:b] for w in s)
            if b <= len(parts) and len(run) >= 20:
                gone |= set(range(a, b)) if run in seen else set()
                seen.add(run)
        result[i] = text and "".join(p for k, p in enumerate(parts) if k not in gone)
    return result


def test_only_the_first_place_keeps_a_passage(spark):
    rng = random.Random(6)
    passages = ["".join(sentence(rng) for _ in range(6)) for _ in range(5)]
    rows = [(0, None), (1, ""), (2, "Short. Short. Short.")]
    for i in range(3, 40):
        own = [sentence(rng) for _ in range(8)]
        own[4:4] = [rng.choice(passages).upper() if i % 2 else rng.choice(passages)]
        rows.append((i, "".join(own)))
    rows.append((40, rows[5][1] + rows[5][1]))
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("gone", F.lit(0))
    got = {r["doc"]["doc_id"]: r["text"] for r in sd.remove_repeated_sentences(docs).collect()}
    assert got == brute(rows)
    assert got[40] == "" and got[2] == rows[2][1]


def test_sentences_join_to_the_text():
    for text in ("", "a", " a. b\n\n c?! d", "\n\n", "one.two three . \n"):
        assert "".join(split_sentences(text)) == text
        assert "".join(sd.sentence_parts(text)) == text


def test_passages_inside_long_sentences_are_found(spark):
    rng = random.Random(7)

    def words(n):
        return ["".join(rng.choices("aeinorst", k=6)) for _ in range(n)]

    passages = [words(50) for _ in range(40)]
    texts = [" ".join(words(rng.randrange(30)) + p + words(rng.randrange(30))) for p in passages * 2]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc"]["doc_id"]: r["text"] for r in sd.remove_repeated_sentences(docs).collect()}
    for i, passage in enumerate(passages):
        assert got[i] == texts[i]
        assert len(set(passage) & set(got[i + 40].split())) <= 30


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert sd.remove_repeated_sentences(docs).collect() == []
