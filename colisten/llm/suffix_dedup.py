"""Remove every byte inside a 200-byte string that also starts anywhere else.

Each 200-byte window picks an anchor: the 72 bytes in it with the smallest
hash.  Equal windows pick equal anchors, so windows only have to be compared
within one anchor's group.  Consecutive windows with the same anchor form one
fragment.  Only hashes of anchors and fragments are counted over the corpus;
bytes travel just for anchors that occur in different fragments, one copy of
each.  There, a suffix array over the bytes before and after the anchors tells
how far any two fragments agree to either side.

The suffix array is built by linear grouping: suffixes are grouped by their
longest Lyndon prefix, in descending order, with pointers to the previous
smaller suffix; the order inside the groups then follows in one pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from colisten.session import materialize

MATCH = 200
GRAM = 72
SIDE = MATCH - GRAM             # most bytes of a window to one side of its anchor
WORD = 8                        # bytes that the suffix array reads as one symbol
CHUNK_FRAGMENTS = 15_000
_BASE = 0x9E3779B97F4A7C15


def suffix_array(text: list[int]) -> list[int]:
    """Starts of the suffixes of ``text`` (symbols above 0) in ascending order."""
    text = [*text, 0]
    n = len(text)
    order = sorted(range(n), key=text.__getitem__)
    place, group, end = [0] * n, [0] * n, [0] * n
    for at, s in enumerate(order):
        place[s] = at
        group[s] = at if not at or text[order[at - 1]] != text[s] else group[order[at - 1]]
        end[group[s]] = at
    before = [-1] * n           # previous smaller suffix
    last = n - 1
    while last >= 0:
        first = group[order[last]]
        heads, following = [], {}
        for s in order[first:last + 1]:
            p = s - 1
            while p >= 0 and group[p] > first:
                p = before[p]
            if p >= 0 and group[p] == first:
                following[p] = s
            else:
                heads.append((s, p))
        # A suffix in a lower group grows by the run of this group's prefix after it.
        grown: dict[int, list[int]] = {}
        for s, p in heads:
            run = 0
            while s is not None:
                before[s] = p
                run += 1
                s = following.get(s)
            if p >= 0:
                grown.setdefault(run, []).append(p)
        for run in sorted(grown, reverse=True):
            old_end = {}
            for p in grown[run]:
                g = group[p]
                to = end[g]
                old_end.setdefault(g, to)
                other = order[to]
                order[place[p]], place[other] = other, place[p]
                order[to], place[p] = p, to
                end[g] = to - 1
            starts = {g: end[g] + 1 for g in old_end}
            for p in grown[run]:
                group[p] = starts[group[p]]
            for g, start in starts.items():
                end[start] = old_end[g]
        last = first - 1
    # A suffix follows its group's order by what comes after its Lyndon prefix.
    result, free = [0] * n, list(range(n))
    result[0] = n - 1
    for at in range(n):
        s = result[at]
        p, stop = s - 1, before[s]
        while p != stop and p >= 0:
            g = group[p]
            result[free[g]] = p
            free[g] += 1
            p = before[p]
    return result[1:]


def fragments(raw: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each run of windows with one anchor: the first window, the anchor's start, the number of windows."""
    n = len(raw)
    if n < MATCH:
        return (np.zeros(0, np.int64),) * 3
    power = np.cumprod(np.full(n, _BASE, np.uint64), dtype=np.uint64)
    inverse = np.cumprod(np.full(n, pow(_BASE, -1, 1 << 64), np.uint64), dtype=np.uint64)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum((np.frombuffer(raw, np.uint8) + np.uint64(1)) * power)])
    low = (total[GRAM:] - total[:-GRAM]) * inverse[:n - GRAM + 1]
    low ^= low >> np.uint64(32)
    low *= np.uint64(_BASE)
    # Half hash, half position: the minimum of a window is its first smallest gram.
    low = (low >> np.uint64(32) << np.uint64(32)) | np.arange(len(low), dtype=np.uint64)
    span = 1
    while span <= SIDE:
        step = min(span, SIDE + 1 - span)
        low = np.minimum(low[:-step], low[step:])
        span += step
    anchor = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    lows = np.flatnonzero(np.diff(anchor, prepend=-1))
    return lows, anchor[lows], np.diff(lows, append=len(anchor))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per fragment, with hashes of the anchor and of the whole fragment."""
    for batch in batches:
        for at, text in enumerate(batch.column("raw")):
            raw = text.as_py() or b""
            lo, anchor, size = fragments(raw)
            if not len(lo):
                continue
            gram = np.fromiter((xxh64_intdigest(raw[a:a + GRAM]) for a in anchor.tolist()), np.uint64, len(lo))
            whole = np.fromiter((xxh64_intdigest(raw[a:b]) for a, b in zip(lo.tolist(), (lo + size + MATCH - 1).tolist())),
                                np.uint64, len(lo))
            row = pa.array(np.full(len(lo), at))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(row), batch.column("text_hash").take(row), pa.array(lo.astype(np.int32)),
                 pa.array((anchor - lo).astype(np.int32)), pa.array(size.astype(np.int32)),
                 pa.array(gram.view(np.int64)), pa.array(whole.view(np.int64))],
                names=["id", "text_hash", "lo", "before", "size", "gram", "whole"])


def _depths(sides: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows of ``sides`` in order by group and bytes, and how many bytes each shares with the one before."""
    words, ranks = np.unique(sides.view(f">u{WORD}"), return_inverse=True)
    symbols = np.column_stack([group + len(words), ranks.reshape(len(sides), -1)]) + 1
    starts = np.asarray(suffix_array(symbols.ravel().tolist()))
    order = starts[starts % symbols.shape[1] == 0] // symbols.shape[1]
    differ = sides[order[1:]] != sides[order[:-1]]
    depth = np.where(differ.any(axis=1), differ.argmax(axis=1), SIDE)
    depth[group[order[1:]] != group[order[:-1]]] = -1
    return order, np.concatenate([[-1], depth])


def repeated_windows(group: np.ndarray, before: np.ndarray, raws: list[bytes]) -> np.ndarray:
    """Which windows (columns) of each fragment (row) another fragment of its group has too."""
    n = len(raws)
    left, right = np.full((2, n, SIDE), 0xFF, np.uint8)         # no UTF-8 text has this byte
    after = np.zeros(n, np.int64)
    for i, (raw, b) in enumerate(zip(raws, before.tolist())):
        symbols = np.frombuffer(raw, np.uint8)
        after[i] = len(raw) - b - GRAM
        left[i, :b] = symbols[:b][::-1]
        right[i, :after[i]] = symbols[b + GRAM:]
    (left_order, left_depth), (right_order, right_depth) = _depths(left, group), _depths(right, group)
    repeated = np.zeros((n, SIDE + 1), bool)
    left_class, right_class = np.zeros((2, n), np.int64)
    for b in range(SIDE + 1):
        # Fragments that agree on b bytes before and SIDE - b after the anchor share this window.
        left_class[left_order] = np.cumsum(left_depth < b)
        right_class[right_order] = np.cumsum(right_depth < SIDE - b)
        has = np.flatnonzero((before >= b) & (after >= SIDE - b))
        _, which, times = np.unique(left_class[has] * (n + 1) + right_class[has], return_inverse=True,
                                    return_counts=True)
        same = has[times[which] > 1]
        repeated[same, before[same] - b] = True
    return repeated


def _judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Ranges of repeated windows for each fragment; rows come sorted by gram."""
    def decide(rows: pd.DataFrame) -> pd.DataFrame:
        on = repeated_windows(rows["gram"].factorize()[0], rows["before"].to_numpy(np.int64), rows["raw"].tolist())
        steps = np.diff(on.astype(np.int8), axis=1, prepend=0, append=0)
        (row, first), (_, end) = np.nonzero(steps == 1), np.nonzero(steps == -1)
        return pd.DataFrame({"gram": rows["gram"].to_numpy()[row], "whole": rows["whole"].to_numpy()[row],
                             "first": first, "end": end})

    held = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= CHUNK_FRAGMENTS:
            rows = pd.concat(held, ignore_index=True)
            last = rows["gram"] == rows["gram"].iloc[-1]        # this group may go on
            if not last.all():
                yield decide(rows[~last])
            held = [rows[last]]
    if held:
        yield decide(pd.concat(held, ignore_index=True))


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """``(id, text_hash, spans)``: byte ranges ``(a, b)`` to remove, for rows of ``(id, text_hash, raw)`` that have any."""
    kind = docs.schema["id"].dataType.simpleString()
    found = docs.mapInArrow(_read, f"id {kind}, text_hash long, lo int, before int, size int, gram long, whole long")
    # Most anchors occur once; their fragments go no further.
    grams, _ = materialize(found.groupBy("gram").count().where("count > 1").select("gram"), "repeated-anchors")
    hits, _ = materialize(found.join(grams.hint("merge"), "gram"), "fragments")

    variants = (hits.groupBy("gram", "whole")
                .agg(F.count("*").alias("times"), F.min(F.struct("id", "text_hash", "lo", "before", "size")).alias("at"))
                .withColumn("variants", F.count("*").over(Window.partitionBy("gram"))))
    copied = variants.where("times > 1").select("gram", "whole", F.lit(0).alias("first"), F.col("at.size").alias("end"))

    @F.pandas_udf("array<binary>")
    def slices(raws: pd.Series, places: pd.Series) -> pd.Series:
        return pd.Series([[raw[p["lo"]:p["lo"] + p["size"] + MATCH - 1] for p in rows] for raw, rows in zip(raws, places)])

    wanted = (variants.where("variants > 1")
              .groupBy("at.id", "at.text_hash")
              .agg(F.collect_list(F.struct("gram", "whole", "times", "at.lo", "at.before", "at.size")).alias("places")))
    compared = (_with_texts(docs, wanted, "inner")
                .select(F.inline(F.arrays_zip("places", slices("raw", "places").alias("raw"))))
                .select("places.gram", "places.whole", "places.before", "raw")
                .repartition("gram").sortWithinPartitions("gram")
                .mapInPandas(_judge, "gram long, whole long, first int, end int"))
    return (hits.join(copied.unionByName(compared).hint("merge"), ["gram", "whole"])
            .groupBy("id", "text_hash")
            .agg(F.collect_set(F.struct((F.col("lo") + F.col("first")).alias("a"),
                                        (F.col("lo") + F.col("end") + MATCH - 1).alias("b"))).alias("spans")))


def _with_texts(docs: DataFrame, other: DataFrame, how: str) -> DataFrame:
    """Rows of ``docs`` with what ``other`` has for their id and text; neither side is ever broadcast."""
    other = other.withColumnsRenamed({"id": "_id", "text_hash": "_hash"}).hint("merge")
    return docs.join(other, F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), how)


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)``, ``kept`` being the remaining bytes.

    Texts are judged as they came, not after other removals, and a repeated
    row repeats its whole text.  Null and empty texts have no bytes.
    """
    @F.pandas_udf("n_removed long, n_spans long, kept binary")
    def cut(raws: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        result = []
        for raw, spans in zip(raws, ranges):
            if raw is None or spans is None:
                result.append((0, 0, None))
                continue
            symbols = np.frombuffer(raw, np.uint8)
            steps = np.zeros(len(symbols) + 1, np.int64)
            for span in spans:
                steps[span["a"]] += 1
                steps[span["b"]] -= 1
            gone = np.cumsum(steps[:-1]) > 0
            result.append((gone.sum(), np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1),
                           symbols[~gone].tobytes()))
        return pd.DataFrame(result, columns=["n_removed", "n_spans", "kept"])

    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").alias("id"), F.xxhash64(text).alias("text_hash"), text.cast("binary").alias("raw"))
    edited = (_with_texts(rows, repeated_ranges(rows), "left")
              .withColumn("c", cut(F.when(F.col("spans").isNotNull(), F.col("raw")), "spans")))
    return edited.select(F.col("id").alias("doc_id"), F.octet_length("raw").cast("long").alias("n_bytes"), "c.n_removed",
                         "c.n_spans", F.coalesce("c.kept", "raw").alias("kept"))
