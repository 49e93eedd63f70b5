"""Toxicity from words, with a penalty on reacting to who is mentioned.

A logistic model scores the words of a text and their beginnings.  For every
labelled text that names a group of people, a counterfactual copy names another
group of the same kind instead.  The fit penalises the squared change of the
score between the two, so a group's name cannot become a sign of toxicity just
because it often stands in toxic texts.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from colisten.llm.labelled import calibrate, held_out, probability, training_rows

# Names of groups, by kind; a term is swapped for the next one of its line.
GROUPS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"),
    ("gay", "straight", "lesbian", "bisexual"), ("transgender", "cisgender"),
    ("black", "white", "asian", "latino", "arab"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("immigrants", "locals", "refugees"), ("old", "young"), ("disabled", "deaf", "blind"),
)
SWAPS = {term: line[(i + 1) % len(line)] for line in GROUPS for i, term in enumerate(line)}

PREFIXES = (4, 5)
BUCKETS = 1 << 20
TRAINING_ROWS = 8_000
MIN_DOCUMENTS = 8           # a feature counts once so many sampled texts have it
_WORD = re.compile(r"[^\W\d_]+")


@lru_cache(maxsize=300_000)
def buckets(word: str) -> list[int]:
    """Bucket numbers of a word and of its beginnings."""
    parts = [word, *["^" + word[:n] for n in PREFIXES if len(word) >= n]]
    return [xxh32_intdigest(p.encode("utf-8", "surrogatepass")) % BUCKETS for p in parts]


def features(words: set[str]) -> np.ndarray:
    """The sorted bucket numbers of a set of words; words that begin alike repeat one."""
    return np.sort(np.asarray([b for w in words for b in buckets(w)], np.int32))


class WordWeights(dict):
    """A word's share in the score, found once."""

    def __init__(self, weights: np.ndarray):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> float:
        value = float(sum(self.weights[b] for b in buckets(word)))
        if len(self) < 500_000:
            self[word] = value
        return value

    def margin(self, words: set[str]) -> float:
        """The score of a set of words before calibration; independent of their order."""
        return math.fsum(map(self.__getitem__, words))


def words_of(text: str | None) -> set[str]:
    """Distinct lower-cased words."""
    return set(_WORD.findall((text or "").lower()))


def counterfactual(words: set[str]) -> set[str]:
    """The words with every group's name swapped for another's."""
    return {SWAPS.get(w, w) for w in words}


class _Matrix:
    """Rows of counts over numbered columns, as two index arrays."""

    def __init__(self, rows: list[np.ndarray], column: np.ndarray):
        owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        at = column[np.concatenate(rows)] if len(owner) else np.empty(0, np.int64)
        self.owner, self.at = owner[at >= 0].astype(np.int32), at[at >= 0].astype(np.int32)
        self.n = len(rows)

    def times(self, w: np.ndarray) -> np.ndarray:
        return np.bincount(self.owner, w[self.at], self.n)

    def back(self, v: np.ndarray, size: int) -> np.ndarray:
        return np.bincount(self.at, v[self.owner], size)


def fit(rows: list[np.ndarray], swapped: list[np.ndarray], labels: np.ndarray, fairness: float = 10.0,
        decay: float = 1e-4, steps: int = 150) -> tuple[np.ndarray, float, float]:
    """Bucket weights, and the slope and shift of the score.

    ``fairness`` weighs the squared score change between a text and its
    counterfactual copy, averaged over the texts that have one.  Weights stay
    at 0 or above: harmless words, however many, don't make up for an insult.
    """
    counts = np.bincount(np.concatenate([*rows, np.empty(0, np.int32)]), minlength=BUCKETS)
    known = np.flatnonzero(counts >= MIN_DOCUMENTS)
    column = np.full(BUCKETS, -1, np.int64)
    column[known] = np.arange(len(known))
    pairs = [i for i, (a, b) in enumerate(zip(rows, swapped)) if not np.array_equal(a, b)]
    x = _Matrix(rows, column)
    own, other = (_Matrix([side[i] for i in pairs], column) for side in (rows, swapped))
    w, shift = np.zeros(len(known)), float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    # Adam: step sizes from running means of each slope and its square.
    mean, square = np.zeros(len(known) + 1), np.zeros(len(known) + 1)
    for step in range(1, steps + 1):
        error = probability(x.times(w), 1.0, shift) - labels
        slope = x.back(error, len(w)) / len(rows) + decay * w
        if pairs:
            change = (own.times(w) - other.times(w)) * 2 * fairness / len(pairs)
            slope += own.back(change, len(w)) - other.back(change, len(w))
        slope = np.append(slope, error.mean())
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope ** 2
        move = 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
        w, shift = np.maximum(w - move[:-1], 0.0), shift - move[-1]
    weights = np.zeros(BUCKETS, np.float32)
    weights[known] = w
    return weights, *calibrate(x.times(w), labels)


def score_toxicity(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_ROWS) -> DataFrame:
    """``(doc_id, held_out, score)``: how likely each text is toxic.

    The model learns from at most ``limit`` rows of ``labels`` (``doc_id``,
    ``toxic``) that aren't held out.  Only the text enters the score; null and
    empty texts get the score of a text without words.  Without any usable
    label, every score is 0.5.
    """
    spark = docs.sparkSession

    @F.pandas_udf("own binary, swapped binary")
    def read(texts: pd.Series) -> pd.DataFrame:
        words = [words_of(t) for t in texts]
        return pd.DataFrame({"own": [features(w).tobytes() for w in words],
                             "swapped": [features(counterfactual(w)).tobytes() if w & SWAPS.keys() else None
                                         for w in words]})

    sample = training_rows(docs, labels, "toxic", [read("text").alias("r")], limit)
    model = (np.zeros(BUCKETS, np.float32), 0.0, 0.0)
    if len(sample):
        own = [np.frombuffer(r["own"], np.int32) for r in sample["r"]]
        swapped = [a if r["swapped"] is None else np.frombuffer(r["swapped"], np.int32)
                   for a, r in zip(own, sample["r"])]
        model = fit(own, swapped, sample["label"].to_numpy())
    sent = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights, slope, shift = sent.value
        known = WordWeights(weights)
        for texts in batches:
            yield pd.Series(probability([known.margin(words_of(t)) for t in texts], slope, shift))

    return docs.select("doc_id", held_out().alias("held_out"), score("text").alias("score"))
