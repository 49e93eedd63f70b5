"""The rule ledger against a plain count over texts made up for the test."""

import re
from collections import Counter

from pyspark.sql import functions as F

from colisten.llm import quality_rules as rules

CLEAN = " ".join(f"word{i} und länger" for i in range(40))
TEXTS = [None, "", " \n\t", CLEAN, CLEAN + "\n" + CLEAN, "a b c " * 30, "same line\nsame line\n\n \n same line",
         "| " * 80 + CLEAN, CLEAN.upper(), "x\x0by\x85z \x1c é€😀 ###", "one two", "a b a b a"]


def brute(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    grams = Counter(zip(words, words[1:], words[2:]))
    covered = {i + d for i in range(len(words) - 2) if grams[tuple(words[i:i + 3])] > 1 for d in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def test_measures_and_policies(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumn("failed", F.lit("own"))
    rows = rules.ledger(docs).orderBy("doc_id").collect()
    assert [tuple(r["measures"])[:5] for r in rows] == [brute(t) for t in TEXTS]
    for r in rows:
        words, repeat = r["measures"]["n_words"], r["measures"]["n_repeat_words"]
        assert bool(r["failed"] & rules.policy_mask("base-1")) == (words < 50 or 100 * repeat > 50 * words)
    kept = rules.keep_good(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {3}


def test_ablation_counts_what_one_rule_costs(spark):
    ledger = spark.createDataFrame([(0,), (1,), (1,), (3,), (4,), (0,)], "failed long")
    got = {r["rule"]: (r["failed"], r["only_this_rule"]) for r in rules.ablation(ledger, "corpus-1").collect()}
    assert got == {"few_words": (3, 2), "repeated_phrases": (1, 0), "symbols": (1, 1), "repeated_lines": (0, 0),
                   "word_length": (0, 0), "shouting": (0, 0)}


def test_empty_table(spark):
    assert rules.keep_good(spark.createDataFrame([], "doc_id long, text string")).collect() == []
