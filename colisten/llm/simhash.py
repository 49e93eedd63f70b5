"""SimHash near-duplicates by tiled exact comparison.

Every text becomes a 64-bit fingerprint of its word shingles.  Two texts are
linked when their fingerprints differ in at most ``max_distance`` bits, and
every such link counts: nothing is sampled, bucketed away or capped.

Equal fingerprints collapse to one row first, so a group of a million copies
costs one comparison row.  The distinct fingerprints are laid out in tiles by
the population counts of their four 16-bit quarters.  One flipped bit moves
one of these counts by one, so two tiles whose counts differ by more than the
radius in total cannot hold a link and are never paired.  The remaining tile
pairs are compared exactly with numpy exclusive-or and bit counts.  Large
tiles are cut into blocks of bounded size, and each tile pair returns a
spanning forest of its links rather than all of them.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from colisten.operators.components import connected_components
from colisten.session import materialize

QUARTERS = 4
QUARTER_BITS = 16
BLOCK = 4096            # fingerprints in one block of a tile
COMPARED_ROWS = 256     # rows of one block compared at a time


def fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """SimHash of the lower-cased (A-Z) words of ``text``; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles, count = [b" ".join(words)], 1
    else:
        count = len(words) - shingle_words + 1
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(seed)), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, 65536):
        bits = np.unpackbits(hashes[at:at + 65536].view(np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > count).view(np.int64)[0])


def fingerprint_column(text: Column | str, shingle_words: int = 3) -> Column:
    """:func:`fingerprint` as a long column."""
    @F.pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return compute(text)


def _quarter_counts(fp: str) -> list[Column]:
    mask = (1 << QUARTER_BITS) - 1
    return [F.bit_count(F.shiftrightunsigned(fp, QUARTER_BITS * i).bitwiseAND(F.lit(mask))).alias(f"p{i}")
            for i in range(QUARTERS)]


def _forest(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index reachable from each of ``n`` nodes over links a-b."""
    label = np.arange(n)
    while len(a):
        low = np.minimum(label[a], label[b])
        new = label.copy()
        for ends in (label[a], label[b], a, b):
            np.minimum.at(new, ends, low)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    return label


def tile_links(left: np.ndarray, right: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the pairs, one from each tile, within ``max_distance`` bits."""
    both = np.concatenate([left, right])
    kept_a, kept_b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for at in range(0, len(left), COMPARED_ROWS):
        distance = np.bitwise_count(left[at:at + COMPARED_ROWS, None] ^ right[None, :])
        i, j = np.nonzero(distance <= max_distance)
        if len(i):
            # The links found so far shrink to a forest before the next rows join them.
            label = _forest(len(both), np.concatenate([*kept_a, i + at]),
                            np.concatenate([*kept_b, j + len(left)]))
            moved = np.flatnonzero(label != np.arange(len(both)))
            kept_a, kept_b = [moved], [label[moved]]
    a, b = both[kept_a[0]], both[kept_b[0]]
    return a[a != b], b[a != b]


def _compare_tiles(max_distance: int):
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for left, right in zip(batch["fps"], batch["other_fps"]):
                a, b = tile_links(np.asarray(left, np.int64).view(np.uint64),
                                  np.asarray(right, np.int64).view(np.uint64), max_distance)
                if len(a):
                    yield pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})
    return compare


def fingerprint_links(fps: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints ``fp`` within the radius.

    The links returned join the same fingerprints into the same components as
    the full set of pairs does.
    """
    points = fps.select("fp", *_quarter_counts("fp"))
    counts = [f"p{i}" for i in range(QUARTERS)]
    # At most 17^4 count vectors exist, so this side is small at any input size.
    blocks = points.groupBy(*counts).agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("n_blocks"))
    tiles = (points.join(F.broadcast(blocks), counts)
             .withColumn("block", F.pmod(F.xxhash64("fp"), F.col("n_blocks")))
             .groupBy(*counts, "block").agg(F.collect_list("fp").alias("fps")))
    tiles, _ = materialize(tiles, "simhash-tiles")
    steps = [s for s in itertools.product(range(-max_distance, max_distance + 1), repeat=QUARTERS)
             if sum(map(abs, s)) <= max_distance and s >= (0,) * QUARTERS]
    near = F.explode(F.array(*[F.struct(*[(F.col(c) + d).alias(c) for c, d in zip(counts, s)])
                               for s in steps])).alias("near")
    probes = tiles.select(F.struct(*counts).alias("own"), F.col("block").alias("own_block"), "fps", near)
    others = tiles.select(F.struct(*counts).alias("near"), F.col("block"), F.col("fps").alias("other_fps"))
    pairs = (probes.join(others, "near")
             .where((F.col("own") != F.col("near")) | (F.col("own_block") <= F.col("block")))
             .select("fps", "other_fps"))
    return pairs.mapInPandas(_compare_tiles(max_distance), "a long, b long")


def _grouped(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """``(doc_id, text_hash, fp, first)`` per row; ``first`` is the row its group is known by.

    That is the one with the smallest ``doc_id``, nulls last, then the smallest hash.
    """
    marked, _ = materialize(docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                                        fingerprint_column("text", shingle_words).alias("fp")), "simhash-documents")
    place = F.struct(F.col("doc_id").isNull().alias("unknown"), F.col("doc_id").alias("id"), "text_hash")
    classes = marked.groupBy("fp").agg(F.min(place).alias("first"))
    groups = connected_components(fingerprint_links(classes, max_distance), "a", "b")
    rooted = (classes.join(groups.withColumnRenamed("node", "fp"), "fp", "left")
              .select("fp", "first", F.coalesce("component", "fp").alias("root")))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("first"))
    return marked.join(rooted.drop("first").join(smallest, "root").select("fp", "first"), "fp")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``(doc_id, fp, component_id)``, one row per row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over fingerprints at
    most ``max_distance`` bits apart.  Texts without words (null, empty or
    blank) have fingerprint 0 and link like any other; repeated rows each get
    a row; null ids never become a component's id unless it has no other.
    Only ``doc_id`` and ``text`` are read, so other columns may have any name.
    """
    return _grouped(docs, shingle_words, max_distance).select("doc_id", "fp", F.col("first.id").alias("component_id"))


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the smallest ``doc_id``.

    Rows are told apart by id and text, so unrelated texts that share an id, or
    have none, all stay.  Rows that repeat both are reduced to one.
    """
    groups, _ = materialize(_grouped(docs, shingle_words, max_distance), "simhash-groups")
    keys = [F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")]
    first = F.col("doc_id").eqNullSafe(F.col("first.id")) & (F.col("text_hash") == F.col("first.text_hash"))
    repeated = groups.where(first).groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1").drop("_rows")

    def of(others: DataFrame):
        return docs["doc_id"].eqNullSafe(others["_id"]) & (F.xxhash64(docs["text"]) == others["_hash"])

    # Few documents go, so only their keys meet the texts.
    gone = groups.where(~first).select(*keys).distinct().unionByName(repeated)
    single = docs.join(gone, of(gone), "left_anti")
    return single.unionByName(docs.join(repeated, of(repeated), "left_semi").dropDuplicates(["doc_id", "text"]))
