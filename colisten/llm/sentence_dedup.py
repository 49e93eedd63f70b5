"""Remove passages that repeat across documents, by hashed runs of sentences.

Sentences of ``CUT_WORDS`` words and more are cut into parts after the word with
the smallest hash of every ``CUT_WORDS`` in a row.  So no part is longer, and a
passage is cut alike in every text, but for its first and last few words.

A run of consecutive parts slides over every text: from each part on, the
shortest run of at least ``min_sentences`` parts and ``min_words`` words, and
from each sentence on also the shortest one of whole sentences.  Runs that hash
alike are joined over all documents.  The first one, by document id and place,
stays; parts that any other one covers are removed.
"""

from __future__ import annotations

import re
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from colisten.llm.text_edits import cut_parts, document_key, split_sentences
from colisten.session import materialize

MIN_SENTENCES = 2
MIN_WORDS = 20
CUT_WORDS = 10
_BASE = 0x9E3779B97F4A7C15      # any large odd number

_WORD = re.compile(r"[ \t\n\r\f\v]*[^ \t\n\r\f\v]+[ \t\n\r\f\v]*")


def _word_hashes(sentences: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Words per sentence, and a hash of each lower-cased word; a blank sentence is one word of hash 0."""
    words = [s.lower().encode("utf-8", "surrogatepass").split() or [b""] for s in sentences]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    hashes = np.fromiter(map(xxh64_intdigest, chain.from_iterable(words)), np.uint64, int(sizes.sum()))
    hashes[hashes == xxh64_intdigest(b"")] = 0
    return sizes, hashes


def _cuts(sizes: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first word of every part and then the end; of these, which begin a sentence."""
    starts = np.concatenate([[0], np.cumsum(sizes)])
    if not len(sizes) or sizes.max() < CUT_WORDS:
        return starts, np.arange(len(starts))
    n = len(hashes) - CUT_WORDS + 1
    least, at = hashes[:n].copy(), np.arange(n)
    for k in range(1, CUT_WORDS):
        less = np.flatnonzero(hashes[k:k + n] < least)
        least[less], at[less] = hashes[less + k], less + k
    owner = np.repeat(np.arange(len(sizes)), sizes)
    first = np.zeros(len(hashes) + 1, bool)
    first[starts] = True
    first[at[owner[:n] == owner[CUT_WORDS - 1:]] + 1] = True
    cuts = np.flatnonzero(first)
    return cuts, np.searchsorted(cuts, starts)


def sentence_parts(text: str) -> list[str]:
    """The parts of a text, in order; joined, they are ``text`` again."""
    sentences = split_sentences(text)
    cuts = _cuts(*_word_hashes(sentences))[0].tolist()
    words = [word for s in sentences for word in _WORD.findall(s) or [s]]
    return ["".join(words[a:b]) for a, b in zip(cuts, cuts[1:])]


def _powers(base: int, n: int) -> np.ndarray:
    """The powers 0 to ``n`` of ``base``, modulo 2^64."""
    factors = np.full(n + 1, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def sentence_runs(text: str | None, min_sentences: int, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first part and end of every run; case and white space don't count."""
    sizes, hashes = _word_hashes(split_sentences(text or ""))
    cuts, firsts = _cuts(sizes, hashes)
    number = np.concatenate([[0], np.cumsum(hashes != 0)])      # words before each place
    total = number[cuts]
    runs = []
    for places in (np.arange(len(cuts)), firsts):
        order = np.arange(len(places) - 1)
        ends = np.maximum(np.searchsorted(total[places], total[places[:-1]] + min_words), order + min_sentences)
        whole = ends < len(places)
        runs.append(places[:-1][whole] * len(cuts) + places[ends[whole]])
    starts, ends = np.divmod(np.unique(np.concatenate(runs)), len(cuts))
    # A run's hash is a polynomial in its words' hashes, modulo 2^64: a difference of
    # sums from the beginning, shifted back by the inverse power of where it starts.
    powers, back = _powers(_BASE, number[-1]), _powers(pow(_BASE, -1, 1 << 64), number[-1])
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers[number[:-1]], out=sums[1:])
    found = (sums[cuts[ends]] - sums[cuts[starts]]) * back[total[starts]]
    return found.view(np.int64), starts.astype(np.int32), ends.astype(np.int32)


def repeated_sentences(docs: DataFrame, min_sentences: int = MIN_SENTENCES, min_words: int = MIN_WORDS) -> DataFrame:
    """``(doc, gone)``: numbers of the parts to remove, for documents that have any."""
    @F.pandas_udf("run array<long>, span array<long>")
    def read(texts: pd.Series) -> pd.DataFrame:
        found = (sentence_runs(t, min_sentences, min_words) for t in texts)
        return pd.DataFrame([(runs, starts.astype(np.int64) << 32 | ends) for runs, starts, ends in found],
                            columns=["run", "span"])

    found, _ = materialize(docs.select(document_key().alias("doc"), read("text").alias("runs")).select("doc.*", "runs.*"),
                           "sentence-runs")
    # Plain columns, and a run's first part and end in one number: very many of these rows travel.
    runs = found.select("id", "text_hash", F.inline(F.arrays_zip("run", "span")))
    # Most runs occur once; only the others' places are compared.
    repeated = runs.groupBy("run").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("run")
    again = runs.join(repeated, "run", "left_semi")
    place = F.struct("id", "text_hash", "span")
    first = again.groupBy("run").agg(F.min(place).alias("first"))
    parts = F.sequence(F.shiftright("span", 32), F.col("span").bitwiseAND(F.lit(2**32 - 1)) - 1).cast("array<int>")
    # A document's own runs overlap, so its part numbers are a set of bounded size.
    return (again.join(first, "run").where(place > F.col("first"))
            .select(F.struct("id", "text_hash").alias("doc"), F.explode(parts).alias("part"))
            .groupBy("doc").agg(F.collect_set("part").alias("gone")))


def remove_repeated_sentences(docs: DataFrame, min_sentences: int = MIN_SENTENCES,
                              min_words: int = MIN_WORDS) -> DataFrame:
    """``(doc, text, n_removed)``: the row as a struct, its text without repeated passages.

    ``n_removed`` counts parts.  Null and empty texts stay as they are.  Rows that repeat both id and text
    are one document and are treated alike.
    """
    gone, _ = materialize(repeated_sentences(docs, min_sentences, min_words), "repeated-sentences")
    return cut_parts(docs, gone, sentence_parts, "")
