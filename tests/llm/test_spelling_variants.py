"""Spelling variants against a comparison of all words, over words made up for the test."""

import random
import re
from collections import Counter

from colisten.llm.spelling_variants import near_words, spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(texts, min_letters, min_count, dominance):
    counts = Counter(w for t in texts for w in re.findall("[a-zà-ÿÀ-ß]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    words = {w: n for w, n in counts.items() if len(w) >= min_letters and n >= min_count}
    near = {w: [x for x in words if one_edit(w, x)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-words[x], x), default=None)
        if best is not None and words[best] >= dominance * words[w]:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


def test_variants_match_a_comparison_of_all_words(spark):
    rng = random.Random(5)
    texts = [None, "", "123 -- ×", "Élan élan ÉLAN"]
    for _ in range(120):
        word = "".join(rng.choices("abé", k=rng.randrange(1, 10)))
        times = rng.choice([1, 3, 40])
        texts.append(" ".join([word] * times) + "," + word.upper())
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(word) + 1)
            word = word[:at] + rng.choice(["", "a", "b"]) + word[at + rng.randrange(2):]
            texts.append(f"{word} {word}; " * rng.choice([1, 5]))
    docs = spark.createDataFrame([(t, "own") for t in texts], "text string, word string")
    for limits in [(3, 2, 3), (1, 1, 2), (7, 2, 10)]:
        got = [tuple(r) for r in spelling_variants(docs, *limits).collect()]
        assert len(got) == len(set(got))
        assert set(got) == expected(texts, *limits)


def test_chains_end_at_their_last_form(spark):
    chain = ["lettersaaaaaaa"[:7 + i] for i in range(6)]
    words = spark.createDataFrame([(" ".join([w] * 2 ** (i + 1)),) for i, w in enumerate(chain)], "text string")
    roots = {r["word"]: r["root"] for r in spelling_variants(words, dominance=2).collect()}
    assert roots == {w: chain[-1] for w in chain}


def test_each_pair_is_found_once(spark):
    words = spark.createDataFrame([("aaaaaaa", 1), ("aaaaaaaa", 2), ("aaaaaaab", 3), ("b", 1), ("bb", 1)], "word string, n long")
    pairs = [(r["a"], r["b"]) for r in near_words(words).collect()]
    assert sorted(pairs) == [("aaaaaaa", "aaaaaaaa"), ("aaaaaaa", "aaaaaaab"), ("aaaaaaaa", "aaaaaaab"), ("b", "bb")]


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).collect() == []
