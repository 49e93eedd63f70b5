"""Pack tokenised documents into fixed-length sequences, close to the minimum.

Documents are encoded and cut into pieces of at most ``capacity`` tokens.
Full pieces are sequences of their own.  The rest is dealt into groups of
bounded size, each packed by best-fit decreasing.  Dual feasible functions
give a lower bound on the sequences that a group needs:

* a group that meets its bound is certified and done, except for the emptiest
  eighth of its sequences, which other groups may still help to fill;
* a group with a gap gives back the pieces of every sequence that isn't full.

What was given back is exchanged: it is dealt into new groups and packed
again.  After ``exchanges`` rounds, only the emptiest eighth moves on, until
what is left fits into one group.
"""

from __future__ import annotations

import math
import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colisten.llm.word_cache import WordCache
from colisten.session import materialize

GROUP_PIECES = 100_000
CACHED_WORDS = 250_000
# Latin letters, then symbols other than the apostrophe, which may belong to a contraction.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]*)([!-&(-/:-@\[-`{-~]*)")


class _WordEncoder:
    """Little-endian 32-bit ids of blank-separated words."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        # Most words are letters and perhaps some symbols.  Where the tokenizer only
        # lower-cases these, splits letters from symbols and writes each character in a
        # way of its own, its model alone will do.
        letters = "".join(chr(c) for c in range(0xC0, 0x100) if chr(c).isalpha())
        splitter = self.tokenizer.pre_tokenizer
        self.written = str.maketrans({c: splitter.pre_tokenize_str(c)[0][0] for c in letters}) if splitter else {}
        samples = ["Word,", "IT.", "tokens", "###", "naïveté&&&", letters]
        self.plain = all(self._by_model(*_PLAIN.fullmatch(w).groups()) == self._by_tokenizer([w])[0] for w in samples)

    def _by_tokenizer(self, words: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch(words, add_special_tokens=False)
        return [np.asarray(e.ids, "<u4").tobytes() for e in encoded]

    def _by_model(self, letters: str, symbols: str) -> bytes:
        parts = (letters.lower().translate(self.written), symbols)
        ids = [t.id for part in parts if part for t in self.tokenizer.model.tokenize(part)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def __call__(self, words: list[bytes]) -> list[bytes]:
        texts = [word.decode("utf-8", "replace") for word in words]
        plain = [_PLAIN.fullmatch(text) if self.plain else None for text in texts]
        others = iter(self._by_tokenizer([text for text, match in zip(texts, plain) if not match]))
        return [self._by_model(*match.groups()) if match else next(others) for match in plain]


@lru_cache(maxsize=1)
def _encoder(path: str) -> _WordEncoder:
    return _WordEncoder(path)


def encode(texts: list[str | None], ids: WordCache, end_id: int) -> list[bytes]:
    """Token ids of each text, then ``end_id``, as little-endian 32-bit numbers.

    The tokenizer behind ``ids`` must treat blank-separated words on their own,
    as one with word-end marks that drops white space does; words in use are
    then encoded once.
    """
    split = [(t or "").encode("utf-8", "surrogatepass").split() for t in texts]
    found, end = ids.results(set().union(*split)), np.asarray([end_id], "<u4").tobytes()
    return [b"".join(map(found.__getitem__, words)) + end for words in split]


def piece_column(text: Column | str, tokenizer_path: str, capacity: int, end_id: int = 0) -> Column:
    """The pieces of a text, each a binary of little-endian 32-bit ids."""
    @F.pandas_udf("array<binary>")
    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        # Words are remembered for one task: the worker process then serves other jobs, which need the memory.
        ids, step = WordCache(_encoder(tokenizer_path), CACHED_WORDS), 4 * capacity
        for texts in batches:
            result = []
            for at in range(0, len(texts), 128):
                for found in encode(list(texts[at:at + 128]), ids, end_id):
                    result.append([found[a:a + step] for a in range(0, len(found), step)])
            yield pd.Series(result)

    return cut(text)


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Sequences that any packing of ``lengths`` needs, by dual feasible functions."""
    if not len(lengths):
        return 0
    size, times = np.unique(lengths.astype(np.int64), return_counts=True)
    best = -(-int((size * times).sum()) // capacity)
    # Pieces above capacity - cut can share with none of at least cut tokens.
    for cut in size[2 * size <= capacity]:
        value = np.where(size > capacity - cut, capacity, np.where(size >= cut, size, 0))
        best = max(best, -(-int((value * times).sum()) // capacity))
    for k in range(1, 21):
        scaled = (k + 1) * size
        value = np.where(scaled % capacity == 0, k * size, scaled // capacity * capacity)
        best = max(best, -(-int((value * times).sum()) // (k * capacity)))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(sequence, offset)`` of each piece, and the free tokens of each sequence."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, opened = 0, 0        # bit r of rooms: some sequence has r free tokens
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        fitting = rooms >> need
        if fitting:
            room = need + (fitting & -fitting).bit_length() - 1
            s = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, s, opened = capacity, opened, opened + 1
        sequence[i], offset[i] = s, capacity - room
        by_room[room - need].append(s)
        rooms |= 1 << (room - need)
    free = np.zeros(opened, np.int64)
    for room, members in enumerate(by_room):
        free[members] = room
    return sequence, offset, free


def _pack_group(capacity: int, exchange: bool, last: bool):
    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("key")
        lengths = group["length"].to_numpy()
        sequence, offset, free = best_fit_decreasing(lengths, capacity)
        back = np.zeros(len(free), bool)
        if not last:
            if exchange and len(free) > lower_bound(lengths, capacity):
                back = free > 0
            else:
                emptiest = np.argsort(-free, kind="stable")[:1 + len(free) // 8]
                back[emptiest] = free[emptiest] > 0
        return pd.DataFrame({"key": group["key"], "length": lengths, "part": group["part"],
                             "sequence": sequence, "offset": offset, "back": back[sequence]})
    return pack


def assign_sequences(pieces: DataFrame, capacity: int, group_pieces: int = GROUP_PIECES,
                     exchanges: int = 3) -> DataFrame:
    """``(key, sequence_id, offset)`` for rows ``(key, length)`` with unique keys."""
    done = [pieces.where(F.col("length") == capacity)
            .select("key", (-1 - F.col("key")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))]
    pool = pieces.where(F.col("length") < capacity).select("key", "length")
    count = pool.count()
    turn = 0
    while count:
        parts = math.ceil(count / group_pieces)
        dealt = pool.withColumn("part", F.pmod(F.xxhash64("key", F.lit(turn)), F.lit(parts)))
        packed, _ = materialize(
            dealt.groupBy("part").applyInPandas(
                _pack_group(capacity, turn < exchanges, parts == 1),
                "key long, length long, part long, sequence long, offset long, back boolean"),
            "packing")
        number = F.lit(turn << 56) + F.shiftleft("part", 28) + F.col("sequence")
        done.append(packed.where("not back").select("key", number.alias("sequence_id"), "offset"))
        pool = packed.where("back").select("key", "length")
        count = pool.count()
        turn += 1
    result = done[0]
    for more in done[1:]:
        result = result.unionByName(more)
    return result


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids, ids_crc32, sequence_id, offset``.

    ``ids`` holds the piece's token ids as little-endian 32-bit numbers and
    ``start`` counts its document's ids before it.  A null or empty text is
    the single id ``end_id``.  Repeated rows are packed once each.  Only
    ``doc_id`` and ``text`` are read.
    """
    cut = docs.select("doc_id", F.posexplode(piece_column("text", tokenizer_path, capacity, end_id))
                      .alias("piece", "ids"))
    pieces, _ = materialize(
        cut.select("doc_id", "piece", (F.col("piece").cast("long") * capacity).alias("start"),
                   (F.octet_length("ids") / 4).cast("long").alias("length"), "ids",
                   F.crc32("ids").alias("ids_crc32"), F.monotonically_increasing_id().alias("key")),
        "pieces")
    return pieces.join(assign_sequences(pieces, capacity), "key").drop("key")


def sequences(packed: DataFrame) -> DataFrame:
    """``(sequence_id, ids)``: the packed training sequences themselves."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return (packed.groupBy("sequence_id").agg(parts.alias("parts"))
            .select("sequence_id", F.expr("aggregate(parts, cast('' as binary), (a, p) -> concat(a, p.ids))")
                    .alias("ids")))
