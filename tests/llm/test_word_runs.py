"""Runs of repeated words against a search of every stretch, over made-up texts."""

import random

import pytest

from colisten.llm import queries, word_runs


def every_run(words, min_words, min_repeats):
    runs, n = [], len(words)
    for start in range(n):
        for end in range(start + min_words, n + 1):
            for period in range(1, (end - start) // min_repeats + 1):
                if all(words[i] == words[i - period] for i in range(start + period, end)):
                    goes_back = start and words[start - 1] == words[start - 1 + period]
                    goes_on = end < n and words[end] == words[end - period]
                    if not goes_back and not goes_on:
                        runs.append((start, end - start, period))
                    break           # longer periods of the stretch are not its smallest
    return sorted(runs)


@pytest.mark.parametrize("limits", [(6, 4), (2, 2), (5, 3)])
def test_runs_match_a_full_search(limits):
    rng = random.Random(7)
    for _ in range(800):
        words = []
        for _ in range(rng.randrange(5)):
            words += rng.choices([b"a", b"b", b"c", b"d"][:rng.randrange(1, 5)], k=rng.randrange(1, 6)) * rng.randrange(7)
            words = words[:len(words) - rng.randrange(3)]
        assert word_runs.word_runs(words, *limits) == every_run(words, *limits)


def test_documents_with_odd_rows(spark):
    long = " ".join(f"w{i % 7000}" for i in range(60_000))
    texts = [None, "", " \n", "no repeats here", "so so so so so so\tmuch", "so so so so so so\tmuch", long, "x " * 50_000]
    docs = spark.createDataFrame([(None if i == 3 else i // 2, t, "own") for i, t in enumerate(texts)],
                                 "doc_id long, text string, runs string")
    rows = word_runs.collapse_runs(docs).collect()
    got = sorted((str(r["doc_id"]), [tuple(run) for run in r["runs"]], r["collapsed"]) for r in rows)
    first = " ".join(f"w{i}" for i in range(7000))
    assert got == sorted([
        ("0", [], ""), ("0", [], ""), ("1", [], ""), ("None", [], "no repeats here"),
        ("2", [(0, 6, 1)], "so much"), ("2", [(0, 6, 1)], "so much"),
        ("3", [(0, 60_000, 7000)], first), ("3", [(0, 50_000, 1)], "x")])
    assert word_runs.collapse_runs(docs.where("false")).collect() == []


def test_digests_name_the_run_with_the_most_repeats(spark):
    text = "a b a b a b a b c c c c c c c d e e e e e e e"
    row = queries.repeated_run_digests(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert tuple(row[0])[:6] == (1, 3, 8, 7, 1, 7000)
    assert tuple(row[1])[:6] == (2, 0, None, None, None, None)
    assert None not in (row[1]["runs_sha256"], row[1]["collapsed_sha256"])
