"""Find stretches of words that repeat with a period, and drop the repeats.

A run is a stretch that repeats its first ``period`` words over and over, as far
as they go on.  A suffix automaton holds every phrase of a text, and each of its
states the place where its phrases were last seen.  When the next word is
appended, all phrases that end with it lie on one path of states.  The access
operation of a link-cut tree goes along that path and gives it the new place.  It
passes one segment for each older place: there, the segment's longest phrase ended
before.  Where that is no further back than the phrase is long, the two touch and
form a square, whose period is the distance.  The phrase's length says how far
the run reaches back, and later words extend it.

In a run, every word but the first few was seen within one period.  Only stretches
where this holds long enough can have runs, and only they get an automaton.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 6
MIN_REPEATS = 4


class LastPlaces:
    """A link-cut tree over states; every state knows the last place that passed it.

    States are numbered from 1, and ``links`` names each one's parent, 0 for none.
    The states of one path share a splay tree, and its root keeps their place.
    """

    def __init__(self, links: list[int]):
        self.up = list(links)
        self.left, self.right = [0] * len(links), [0] * len(links)
        self.place = [-1] * len(links)

    def _rotate(self, x: int) -> None:
        up, left, right = self.up, self.left, self.right
        y = up[x]
        z = up[y]
        if left[y] == x:
            inner = left[y] = right[x]
            right[x] = y
        else:
            inner = right[y] = left[x]
            left[x] = y
        if inner:
            up[inner] = y
        up[y], up[x] = x, z
        if left[z] == y:
            left[z] = x
        elif right[z] == y:
            right[z] = x
        self.place[x] = self.place[y]

    def _splay(self, x: int) -> None:
        up, left, right = self.up, self.left, self.right
        while left[up[x]] == x or right[up[x]] == x:
            y = up[x]
            z = up[y]
            if left[z] == y or right[z] == y:
                self._rotate(y if (left[y] == x) == (left[z] == y) else x)
            self._rotate(x)

    def access(self, state: int, place: int) -> list[tuple[int, int]]:
        """Give the path from the root to ``state`` a new place.

        Returns ``(deepest state, old place)`` for every segment that had one.
        """
        passed = []
        below, x = 0, state
        while x:
            self._splay(x)
            if self.place[x] >= 0:
                passed.append((x, self.place[x]))
            deeper = self.right[x]
            if deeper:
                self.place[deeper] = self.place[x]
            self.right[x] = below
            below, x = x, self.up[x]
        self._splay(state)
        self.place[state] = place
        return passed


def suffix_automaton(codes: list[int]) -> tuple[list[int], list[int], list[int]]:
    """``(links, lengths, ends)``: each state's parent and longest phrase, and the state of each prefix.

    State 1 is the empty phrase and 0 stands for none.
    """
    follow: list[dict[int, int]] = [{}, {}]
    links, lengths, ends = [0, 0], [0, 0], []
    last = 1
    for n, code in enumerate(codes, 1):
        new, state = len(links), last
        follow.append({})
        links.append(1)
        lengths.append(n)
        while state and code not in follow[state]:
            follow[state][code] = new
            state = links[state]
        if state:
            target = follow[state][code]
            if lengths[target] > lengths[state] + 1:
                copy = len(links)
                follow.append(dict(follow[target]))
                links.append(links[target])
                lengths.append(lengths[state] + 1)
                links[target] = copy
                while state and follow[state].get(code) == target:
                    follow[state][code] = copy
                    state = links[state]
                target = copy
            links[new] = target
        last = new
        ends.append(new)
    return links, lengths, ends


def runs_in(codes: list[int], min_words: int, min_repeats: int) -> dict[tuple[int, int], int]:
    """The end of each run, by its start and its smallest period."""
    links, lengths, ends = suffix_automaton(codes)
    places = LastPlaces(links)
    runs = {}
    for at, state in enumerate(ends):
        for deepest, before in places.access(state, at):
            period = at - before
            length = lengths[deepest] + period
            if length >= min_words and length >= min_repeats * period:
                runs[at + 1 - length, period] = at + 1
    return runs


def repeating_stretches(codes: np.ndarray, min_words: int, min_repeats: int) -> list[tuple[int, int]]:
    """Bounds of separate stretches that together hold every run whole."""
    n = len(codes)
    order = np.argsort(codes, kind="stable")
    gaps = np.full(n, n)
    same = codes[order[1:]] == codes[order[:-1]]
    gaps[order[1:][same]] = np.diff(order)[same]        # words since the same word was last seen
    depth = np.zeros(n + 1, np.int64)
    longest = 1
    while min_repeats * (longest // 2 + 1) <= n:
        # For periods over half of ``longest``, up to it.
        least = max((min_repeats - 1) * (longest // 2 + 1), min_words - longest)
        edges = np.flatnonzero(np.diff(np.concatenate([[False], gaps <= longest, [False]])))
        first, end = edges[::2], edges[1::2]
        enough = end - first >= least
        np.add.at(depth, np.maximum(first[enough] - longest, 0), 1)
        np.add.at(depth, end[enough], -1)
        longest *= 2
    bounds = np.flatnonzero(np.diff(np.concatenate([[False], np.cumsum(depth[:-1]) > 0, [False]]))).tolist()
    return list(zip(bounds[::2], bounds[1::2]))


def word_runs(words: list[bytes], min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run, in this order."""
    seen: dict[bytes, int] = {}
    codes = np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int64, len(words))
    if len(seen) == len(words):
        return []
    return sorted((a + start, end - start, period)
                  for a, b in repeating_stretches(codes, min_words, min_repeats)
                  for (start, period), end in runs_in(codes[a:b].tolist(), min_words, min_repeats).items())


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that no run holds after its first period."""
    steps = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        steps[start + period] += 1
        steps[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(steps[:-1]) == 0).tolist()]


def runs_column(text: Column | str, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> Column:
    """A struct of a text's ``runs`` and its ``collapsed`` text: the words left, joined by blanks."""
    @F.pandas_udf("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = (text or "").encode("utf-8", "surrogatepass").split()
            runs = word_runs(words, min_words, min_repeats)
            left = without_repeats(words, runs) if runs else words
            rows.append(([dict(zip(("start", "length", "period"), run)) for run in runs],
                         b" ".join(left).decode("utf-8", "surrogatepass")))
        return pd.DataFrame(rows, columns=["runs", "collapsed"])

    return find(text)


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """``(doc_id, runs, collapsed)``, one row per row of ``docs``.

    A run has at least ``min_words`` words and ``min_repeats`` (2 or more) times its
    smallest period.  Words are parted by ASCII white space.  Null, empty and blank
    texts have no runs and collapse to an empty text.  Repeated rows and null ids
    each get a row.  Only ``doc_id`` and ``text`` are read.
    """
    found = docs.select("doc_id", runs_column("text", min_words, min_repeats).alias("found"))
    return found.select("doc_id", "found.runs", "found.collapsed")
