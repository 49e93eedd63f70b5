"""Delete lines that a document shares with an earlier one, by aligning the two.

Overlapping documents are found through hashed runs of lines: at every line
starts the shortest run of lines that holds ``min_block_chars`` characters.
Such a run is rare, since a short common line always brings its neighbours
along, and any common block worth deleting starts with one.  A run links each
of its documents to the first document that has it, so a run held by a million
documents makes a million links and not their pairs.

Each linked pair is aligned with patience diff on line hashes alone.  Aligned
blocks of at least ``min_block_chars`` characters are deleted from the later
document.  An alignment keeps the order and pairs a line once, so the lines left
over are then searched for blocks that the earlier document has anywhere: moved,
repeated, or without any unique line.  The first holder of a run keeps it, so
one copy of every text stays.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from colisten.llm.text_edits import cut_parts, document_key
from colisten.session import materialize

MIN_BLOCK_CHARS = 100


def _signed(values) -> np.ndarray:
    return np.fromiter(values, np.uint64).view(np.int64)


def line_runs(text: str | None, min_block_chars: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and length of each line without outer blanks, and the hashed runs."""
    lines = [line.strip() for line in (text or "").encode("utf-8", "surrogatepass").split(b"\n")]
    sizes = np.fromiter(map(len, lines), np.int64, len(lines))
    total = np.concatenate([[0], np.cumsum(sizes)])
    ends = np.searchsorted(total, total[:-1] + min_block_chars)
    runs = {xxh64_intdigest(b"\n".join(lines[i:e])) for i, e in enumerate(ends.tolist())
            if e <= len(lines) and lines[i]}
    return _signed(map(xxh64_intdigest, lines)), sizes, _signed(runs)


def patience_matches(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Index pairs of equal lines, rising in both, by patience diff."""
    matches, spans = [], [(0, len(a), 0, len(b))]
    while spans:
        a0, a1, b0, b1 = spans.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            matches.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            matches.append((a1, b1))
        if a0 == a1 or b0 == b1:
            continue
        where: dict[int, list[int]] = {}
        for side, lines, lo, hi in ((0, a, a0, a1), (1, b, b0, b1)):
            for i in range(lo, hi):
                seen = where.setdefault(lines[i], [-1, -1])
                seen[side] = i if seen[side] == -1 else -2
        unique = sorted(tuple(p) for p in where.values() if min(p) >= 0)
        # The longest rising sequence of lines that are unique on both sides.
        tops: list[int] = []
        piles: list[int] = []
        before = [-1] * len(unique)
        for k, (_, j) in enumerate(unique):
            at = bisect_left(tops, j)
            before[k] = piles[at - 1] if at else -1
            tops[at:at + 1], piles[at:at + 1] = [j], [k]
        k = piles[-1] if piles else -1
        anchors = []
        while k >= 0:
            anchors.append(unique[k])
            k = before[k]
        if anchors:
            # Each stretch starts at an anchor, which its common head then takes.
            starts = [(a0, b0), *reversed(anchors)]
            for (i, j), (i2, j2) in zip(starts, [*starts[1:], (a1, b1)]):
                spans.append((i, i2, j, j2))
    return sorted(matches)


def block_index(lines: list[int]) -> tuple[list[dict[int, int]], list[int], list[int]]:
    """A suffix automaton: steps, shorter state and longest block of each state.

    It accepts exactly the blocks of consecutive ``lines`` and takes linear space.
    """
    steps, shorter, longest, last = [{}], [-1], [0], 0
    for line in lines:
        new, p = len(steps), last
        steps.append({})
        shorter.append(0)
        longest.append(longest[last] + 1)
        while p >= 0 and line not in steps[p]:
            steps[p][line] = new
            p = shorter[p]
        if p >= 0:
            q = steps[p][line]
            if longest[q] > longest[p] + 1:
                copy = len(steps)
                steps.append(dict(steps[q]))
                shorter.append(shorter[q])
                longest.append(longest[p] + 1)
                while p >= 0 and steps[p].get(line) == q:
                    steps[p][line] = copy
                    p = shorter[p]
                shorter[q] = q = copy
            shorter[new] = q
        last = new
    return steps, shorter, longest


def longest_blocks(index: tuple[list[dict[int, int]], list[int], list[int]], lines: list[int]) -> list[tuple[int, int]]:
    """``[start, end)`` of every block of ``lines`` in the index that can't be made longer."""
    steps, shorter, longest = index
    blocks, state, size = [], 0, 0
    for end, line in enumerate(lines):
        if line not in steps[state]:
            if size:
                blocks.append((end - size, end))
            while state >= 0 and line not in steps[state]:
                state = shorter[state]
            size = longest[state] if state >= 0 else -1
        state = steps[state][line] if state >= 0 else 0
        size += 1
    return [*blocks, (len(lines) - size, len(lines))] if size else blocks


def common_lines(a: np.ndarray, b: np.ndarray, sizes: np.ndarray, min_block_chars: int) -> list[int]:
    """Line numbers of ``b`` in blocks of enough characters that ``a`` has too.

    Without these lines no such block is left.
    """
    gone = np.zeros(len(b), bool)
    pairs = np.asarray(patience_matches(a.tolist(), b.tolist()), np.int64).reshape(-1, 2)
    breaks = np.flatnonzero((np.diff(pairs, axis=0) != 1).any(axis=1)) + 1
    for block in np.split(pairs[:, 1], breaks):
        gone[block] = sizes[block].sum() >= min_block_chars
    # Stretches of lines left over that all occur in the earlier document.
    left = np.concatenate([[False], ~gone & np.isin(b, a), [False]])
    stretches = [(s, e) for s, e in np.flatnonzero(np.diff(left)).reshape(-1, 2).tolist()
                 if sizes[s:e].sum() >= min_block_chars]
    index = block_index(a.tolist()) if stretches else None
    for start, end in stretches:
        for s, e in longest_blocks(index, b[start:end].tolist()):
            if sizes[start + s:start + e].sum() >= min_block_chars:
                gone[start + s:start + e] = True
    return np.flatnonzero(gone).tolist()


def shared_lines(docs: DataFrame, min_block_chars: int = MIN_BLOCK_CHARS) -> DataFrame:
    """``(doc, gone)``: line numbers to delete, for documents that have any."""
    @F.pandas_udf("lines array<long>, sizes array<long>, runs array<long>")
    def read(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([line_runs(t, min_block_chars) for t in texts], columns=["lines", "sizes", "runs"])

    @F.pandas_udf("array<int>")
    def align(a: pd.Series, b: pd.Series, sizes: pd.Series) -> pd.Series:
        return pd.Series([common_lines(*x, min_block_chars) for x in zip(a, b, sizes)])

    keyed = docs.select(document_key().alias("doc"), read("text").alias("r"))
    read_docs, _ = materialize(keyed.select("doc", "r.*"), "lines")
    held = read_docs.select("doc", F.explode("runs").alias("run"))
    first = (held.groupBy("run").agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
             .where(F.col("first") != F.col("last")).select("run", "first"))
    links = held.join(first, "run").where(F.col("doc") > F.col("first")).select("doc", "first").distinct()
    one_each = read_docs.dropDuplicates(["doc"])
    earlier = one_each.select(F.col("doc").alias("first"), F.col("lines").alias("earlier_lines"))
    return (links.join(earlier, "first").join(one_each.select("doc", "lines", "sizes"), "doc")
            .select("doc", F.explode(align("earlier_lines", "lines", "sizes")).alias("line"))
            .groupBy("doc").agg(F.collect_set("line").alias("gone")))


def remove_shared_lines(docs: DataFrame, min_block_chars: int = MIN_BLOCK_CHARS) -> DataFrame:
    """``(doc, text, n_removed)``: the row as a struct, its text without shared lines.

    Documents are ordered by ``doc_id``, nulls first, then by a hash of the
    text.  Rows that repeat both are one document and are treated alike.
    Null and empty texts stay as they are.
    """
    gone, _ = materialize(shared_lines(docs, min_block_chars), "shared-lines")
    return cut_parts(docs, gone, lambda text: text.split("\n"), "\n")


def keep_new_lines(docs: DataFrame, min_block_chars: int = MIN_BLOCK_CHARS) -> DataFrame:
    """``docs`` with shared lines deleted; documents with nothing else left are dropped.

    A column ``n_chars`` is brought up to date with the shorter text.
    """
    edited = remove_shared_lines(docs, min_block_chars)
    emptied = (F.col("n_removed") > 0) & (F.trim(F.regexp_replace("text", r"\s+", " ")) == "")
    new = {"text": F.col("text"), "n_chars": F.when(F.col("n_removed") > 0, F.length("text").cast("long"))}
    columns = []
    for c in docs.columns:
        old = F.col(f"doc.`{c}`")
        columns.append((F.coalesce(new[c], old) if c in new else old).alias(c))
    return edited.where(~emptied).select(*columns)
