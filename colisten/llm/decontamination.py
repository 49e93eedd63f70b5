"""Find benchmark items in documents with one Aho-Corasick automaton.

Benchmark texts are normalised to lower-cased words and cut into windows of
consecutive words.  All windows form one automaton, and every document is
scanned once, whole.  Matches are mapped back to word numbers and to character
offsets of the original text.

The windows travel to the executors with the query, so their size is checked:
a benchmark beyond ``part_chars`` characters is split into parts, and each
batch of documents is scanned with one part's automaton after another.
"""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Iterable
from itertools import pairwise

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 10
PART_CHARS = 4_000_000

# A word is a run of ASCII letters, digits and non-ASCII characters.
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_TO_WORDS = bytes(b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A
                  else b + 32 if 0x41 <= b <= 0x5A else 0x20 for b in range(256))
_built: dict[str, ahocorasick.Automaton] = {}


def normalise(text: str | None) -> list[bytes]:
    """The lower-cased words of ``text``."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TO_WORDS).split()


def _framed(words: list[bytes]) -> str:
    # One character per byte; the blanks at both ends keep matches on word limits.
    return (b" " + b" ".join(words) + b" ").decode("latin-1")


def build_automaton(items: Iterable[tuple[str | None, str | None]], window_words: int) -> ahocorasick.Automaton:
    """An automaton over the word windows of ``(item_id, text)`` pairs."""
    windows: dict[str, tuple[int, set]] = {}
    for item_id, text in items:
        words = normalise(text)
        for at in range(max(1, len(words) - window_words + 1) if words else 0):
            window = words[at:at + window_words]
            windows.setdefault(_framed(window), (len(window), set()))[1].add(item_id)
    automaton = ahocorasick.Automaton()
    for key, value in windows.items():
        automaton.add_word(key, value)
    automaton.make_automaton()
    return automaton


def scan(words: list[bytes], automaton: ahocorasick.Automaton) -> tuple[np.ndarray | None, set]:
    """Which words lie in a window, and the items whose windows occur."""
    if not words or not len(automaton):
        return None, set()
    framed = _framed(words)
    items: set = set()
    steps = blanks = None
    for end, (length, ids) in automaton.iter(framed):
        if steps is None:
            blanks = np.flatnonzero(np.frombuffer(framed.encode("latin-1"), np.uint8) == 0x20)
            steps = np.zeros(len(words) + 1, np.int64)
        last = int(np.searchsorted(blanks, end))
        steps[last - length] += 1
        steps[last] -= 1
        items |= ids
    return (None if steps is None else np.cumsum(steps[:-1]) > 0), items


def _spans(text: str, hit: np.ndarray) -> list[dict[str, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]])))
    at = [(m.start(), m.end()) for m in _WORD.finditer(text)]
    return [{"start": at[a][0], "end": at[b - 1][1]} for a, b in list(pairwise(edges.tolist()))[::2]]


def find_items(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS,
               part_chars: int = PART_CHARS) -> DataFrame:
    """All columns of ``docs`` in a struct ``doc``, and a struct ``found``:

    * ``n_words``, ``n_hit``: words of the text, and those inside a matching window;
    * ``items``: ids (as text, sorted) of the items with a matching window;
    * ``spans``: character ranges ``[start, end)`` of the original text that match.

    ``benchmark`` has ``item_id`` and ``text``.  An item shorter than a window
    is one window; an item without words matches nothing.  Null and empty
    texts have no words.  Items with a null id count as hits but are not listed.
    """
    spark = docs.sparkSession
    texts = benchmark.select(F.col("item_id").cast("string"), "text").where(F.col("text").isNotNull()).distinct()
    total = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(1, math.ceil(total / part_chars))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    sent = [spark.sparkContext.broadcast([tuple(r) for r in texts.where(part == p).collect()])
            for p in range(parts)]
    run = uuid.uuid4().hex

    def automaton(p: int) -> ahocorasick.Automaton:
        key = f"{run}-{p}"
        if key not in _built:
            _built.clear()
            _built[key] = build_automaton(sent[p].value, window_words)
        return _built[key]

    @F.pandas_udf("n_words long, n_hit long, items array<string>, spans array<struct<start: int, end: int>>")
    def search(column: pd.Series) -> pd.DataFrame:
        hits: list[np.ndarray | None] = [None] * len(column)
        items: list[set] = [set() for _ in range(len(column))]
        counts = [0] * len(column)
        for p in range(parts):
            current = automaton(p)
            for i, text in enumerate(column):
                words = normalise(text)
                counts[i] = len(words)
                hit, found = scan(words, current)
                if hit is not None:
                    hits[i] = hit if hits[i] is None else hits[i] | hit
                    items[i] |= found
        return pd.DataFrame({
            "n_words": counts,
            "n_hit": [0 if h is None else int(h.sum()) for h in hits],
            "items": [sorted(x for x in found if x is not None) for found in items],
            "spans": [[] if h is None else _spans(t, h) for t, h in zip(column, hits)],
        })

    return docs.select(F.struct("*").alias("doc"), search("text").alias("found"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """The rows of ``docs`` without any benchmark window, with all their columns."""
    found = find_items(docs, benchmark, window_words)
    return found.where("found.n_hit = 0").select(*[F.col(f"doc.`{c}`") for c in docs.columns])
