"""Text quality from n-gram indicators: naive Bayes ratios and a linear SVM.

Words are reduced to their shape (case, length, last character, whether the
phrase has occurred before), so that the model also judges words it has never
seen.  Indicators say which shape n-grams a text has, and which make up much of
it.  Each indicator is scaled by the log ratio of its frequency in the two
classes, and a hinge-loss linear model is fitted to the scaled indicators by
dual coordinate descent.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colisten.llm.labelled import calibrate, held_out, probability, training_rows

SHAPES = 4 * 4 * 5              # case, last character, length
CODES = 2 * SHAPES              # and whether the phrase is a repeated one
NGRAMS = CODES + CODES * CODES  # single codes and pairs
SHARES = (0.0, 0.05, 0.25)      # indicators: present, above 5 % and above 25 % of the text
FEATURES = NGRAMS * len(SHARES) + 1
TRAINING_ROWS = 12_000


class _Shapes(dict):
    """The shape number of each word, found once."""

    def __missing__(self, word: bytes) -> int:
        case = 0 if word.islower() else 1 if word.isupper() else 2 if word.istitle() else 3
        last = word[-1:]
        end = 0 if last.isalnum() or last >= b"\x80" else 1 if last in b".,;:" else 2 if last in b"!?" else 3
        shape = (case * 4 + end) * 5 + min(4, len(word).bit_length() - 1)
        if len(self) < 500_000:
            self[word] = shape
        return shape


_shapes = _Shapes()


def indicators(text: str | None) -> np.ndarray:
    """The numbers of the indicators that are on; the last one always is."""
    words = (text or "").encode("utf-8", "surrogatepass").split()
    always = np.asarray([FEATURES - 1], np.int32)
    if not words:
        return always
    codes = np.fromiter(map(_shapes.__getitem__, words), np.int64, len(words))
    if len(words) > 2:
        h = np.fromiter(map(hash, words), np.int64, len(words))
        phrases = (h[:-2] * 31 + h[1:-1]) * 31 + h[2:]
        again = np.ones(len(phrases), bool)
        again[np.unique(phrases, return_index=True)[1]] = False
        codes[:-2] += SHAPES * again
    grams = np.concatenate([codes, CODES + codes[:-1] * CODES + codes[1:]])
    gram, times = np.unique(grams, return_counts=True)
    on = [gram[times > share * len(words)] + level * NGRAMS for level, share in enumerate(SHARES)]
    return np.concatenate([*on, always]).astype(np.int32)


def fit(rows: list[np.ndarray], labels: np.ndarray, cost: float = 0.1, passes: int = 20,
        seed: int = 0) -> tuple[np.ndarray, float, float]:
    """Weight of every indicator, and the slope and shift of the score."""
    def log_share(chosen: np.ndarray) -> np.ndarray:
        counts = np.ones(FEATURES)
        for i in np.flatnonzero(chosen):
            counts[rows[i]] += 1
        return np.log(counts / (chosen.sum() + 2))

    ratio = log_share(labels == 1) - log_share(labels == 0)
    ratio[-1] = 1.0
    sign = np.where(labels == 1, 1.0, -1.0)
    values = [ratio[r] for r in rows]
    norms = np.asarray([v @ v for v in values])
    w, alpha, rng = np.zeros(FEATURES), np.zeros(len(rows)), np.random.default_rng(seed)
    for _ in range(passes):
        for i in rng.permutation(len(rows)):
            gradient = sign[i] * (w[rows[i]] @ values[i]) - 1
            new = min(max(alpha[i] - gradient / norms[i], 0.0), cost)
            if new != alpha[i]:
                w[rows[i]] += (new - alpha[i]) * sign[i] * values[i]
                alpha[i] = new
    weights = w * ratio
    return weights, *calibrate(np.asarray([weights[r].sum() for r in rows]), labels)


def score_quality(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_ROWS) -> DataFrame:
    """``(doc_id, held_out, score)``: how likely each text is of good quality.

    The model learns from at most ``limit`` rows of ``labels`` (``doc_id``,
    ``quality``) that aren't held out.  Only the text enters the score; null
    and empty texts get the score of a text without words.  Without any
    usable label, every score is 0.5.
    """
    spark = docs.sparkSession

    @F.pandas_udf("binary")
    def read(texts: pd.Series) -> pd.Series:
        return pd.Series([indicators(t).tobytes() for t in texts])

    sample = training_rows(docs, labels, "quality", [read("text").alias("on")], limit)
    model = (np.zeros(FEATURES), 0.0, 0.0)
    if len(sample):
        model = fit([np.frombuffer(on, np.int32) for on in sample["on"]], sample["label"].to_numpy())
    sent = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        weights, slope, shift = sent.value
        return pd.Series(probability([weights[indicators(t)].sum() for t in texts], slope, shift))

    return docs.select("doc_id", held_out().alias("held_out"), score("text").alias("score"))
