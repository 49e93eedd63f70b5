"""SentencePiece BPE encoding by backtracking, and decoding.

A sequence of pieces is what merging by score gives for a text exactly when each
piece comes out of its own text, and each two neighbours out of theirs.  So the
encoder takes the longest piece at every place and checks it against the piece
before, by merging the text of the two again.  Where they don't fit, the next
shorter piece is tried.  A place where none fits has no valid ending at all: it is
marked as failed, and the piece before gives way.

An Aho-Corasick automaton over the vocabulary finds the longest pieces.  No piece goes on after a word's end, so each distinct word is encoded once
and remembered.
"""

from __future__ import annotations

import codecs
import re
from functools import lru_cache
from itertools import groupby, pairwise

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colisten.llm.word_cache import WordCache

BLANK = "▁"            # stands for a blank inside pieces
CACHED_WORDS = 300_000
CACHED_PAIRS = 300_000
TEXTS_AT_ONCE = 128
_LETTER = re.compile(r"[^\W\d_]")


def _each_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("each-byte", _each_byte)


class PieceCodec:
    """The vocabulary of one model file, with encoder and decoder.

    Takes BPE models with byte fallback that leave texts as they are but for
    a blank put in front; others raise a ``ValueError``.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.vocab_size()
        special = [model.is_control(i) or model.is_unknown(i) for i in range(size)]
        names = [model.id_to_piece(i) for i in range(size)]
        self.begin, self.end = model.bos_id(), model.eos_id()
        self.byte_ids = {int(names[i][3:5], 16): i for i in range(size) if model.is_byte(i)}
        self.ids = {names[i]: i for i in range(size) if not special[i] and not model.is_byte(i)}
        self.scores = {piece: model.get_score(i) for piece, i in self.ids.items()}
        letters = {piece for piece in self.ids if len(piece) == 1}
        if (model.normalize(" ﬁ  A ") != f"{BLANK * 2}ﬁ{BLANK * 2}A{BLANK}" or len(self.byte_ids) < 256
                or not letters.issuperset("".join(self.ids)) or any(map(model.is_unused, range(size)))):
            raise ValueError(f"not a plain BPE model with byte fallback: {path}")

        # A piece that its own text doesn't merge to is never part of a result.
        whole = {piece for piece in self.ids if self.merge(piece) == [piece]}
        self.matches = ahocorasick.Automaton()
        for piece in whole:
            self.matches.add_word(piece, len(piece))
        self.matches.make_automaton()
        self.longest_piece = max(map(len, whole))
        # For everything that a piece begins with, the length of the longest piece that it begins with itself.
        self.begins = {"": 0}
        for start in sorted({piece[:n] for piece in whole for n in range(1, len(piece) + 1)}):
            self.begins[start] = len(start) if start in whole else self.begins[start[:-1]]
        self.fit = lru_cache(CACHED_PAIRS)(lambda left, right: self.merge(left + right) == [left, right])

        if any(BLANK in piece.lstrip(BLANK) for piece in whole):
            raise ValueError(f"pieces go on after a word's end: {path}")
        self.letters = letters
        # Words end at blanks, at line breaks and other symbols of no piece, and
        # after letters where a symbol comes that follows no letter in any piece.
        symbols = {c for c in map(chr, range(128)) if not c.isalnum()}
        unknown = "".join(map(re.escape, sorted(symbols - letters)))
        after_letters = {b for piece in whole for a, b in pairwise(piece) if _LETTER.match(a)}
        ends = "".join(map(re.escape, sorted(symbols - after_letters)))
        self.words = re.compile(f"{BLANK}*{_LETTER.pattern}++(?=[{BLANK}{ends}]|$)|"
                                f"{BLANK}*[^{BLANK}{unknown}]+|{BLANK}+|[{unknown}]+")
        self.cache = WordCache(lambda words: [self._packed(w) for w in words], CACHED_WORDS)

        self.surface = [b"" if model.is_control(i) else " ⁇ ".encode() if model.is_unknown(i)
                        else names[i].replace(BLANK, " ").encode() for i in range(size)]
        for byte, i in self.byte_ids.items():
            self.surface[i] = bytes([byte])
        self.blank_first = np.array([name.startswith(BLANK) for name in names])
        self.silent = np.array([model.is_control(i) for i in range(size)])

    def merge(self, text: str) -> list[str]:
        """The pieces of a short text, by merging its best pair until none is left."""
        parts, scores = list(text), self.scores
        while True:
            pairs = [(scores[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in scores]
            if not pairs:
                return parts
            at = -max(pairs)[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def _longest(self, word: str, at: int) -> int:
        """The length of the longest piece at a place."""
        rest = word[at:at + self.longest_piece]
        return self.begins[rest[:self.matches.longest_prefix(rest)]]

    def pieces(self, word: str) -> list[str]:
        """The pieces of a text of known characters, by backtracking."""
        failed = bytearray(len(word) + 1)
        found: list[str] = []
        at, length = 0, self._longest(word, 0)
        while at < len(word):
            while length:
                piece = word[at:at + length]
                if not failed[at + length] and (not found or self.fit(found[-1], piece)):
                    break
                length = self.begins[piece[:-1]]
            if length:
                found.append(piece)
                at += length
                length = self._longest(word, at)
            else:
                failed[at] = 1
                length = len(found.pop())
                at -= length
        return found

    def _packed(self, word: str) -> bytes:
        ids = []
        for known, letters in groupby(word, self.letters.__contains__):
            part = "".join(letters)
            ids += ([self.ids[piece] for piece in self.pieces(part)] if known
                    else [self.byte_ids[byte] for byte in part.encode("utf-8", "surrogatepass")])
        return np.array(ids, "<u4").tobytes()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text between the begin and the end id, as little-endian 32-bit numbers."""
        begin, end = np.array([[self.begin], [self.end]], "<u4")
        split = [self.words.findall(BLANK + t.replace(" ", BLANK)) if t else [] for t in texts]
        ids = self.cache.results(set().union(*split))
        return [begin.tobytes() + b"".join(map(ids.__getitem__, words)) + end.tobytes() for words in split]

    def decode(self, packed: bytes) -> str:
        """The text of packed ids, without the blank put in front; bytes that form no character become U+FFFD."""
        ids = np.frombuffer(packed, "<u4")
        silent = self.silent[ids]
        # Bytes on both sides of a control id form no character together.
        runs = np.split(ids, np.flatnonzero(silent))
        text = "".join(b"".join(map(self.surface.__getitem__, run.tolist())).decode("utf-8", "each-byte") for run in runs)
        return text[1:] if self.blank_first[ids[~silent][:1]].any() else text


_codecs: dict[str, PieceCodec] = {}


def codec(path: str) -> PieceCodec:
    """The codec of a model file, built once per Python process."""
    if path not in _codecs:
        _codecs[path] = PieceCodec(path)
    return _codecs[path]


def encode_column(text: Column | str, model_path: str) -> Column:
    """The ids of a text as a binary of little-endian 32-bit numbers; a null text is empty."""
    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        parts = (list(texts[at:at + TEXTS_AT_ONCE]) for at in range(0, len(texts), TEXTS_AT_ONCE))
        return pd.Series([ids for part in parts for ids in codec(model_path).encode(part)], dtype="object")

    return encode(text)


def round_trip_column(text: Column | str, model_path: str) -> Column:
    """A struct of a text's ``ids``, as :func:`encode_column` gives them, and the text ``decoded`` from these."""
    @F.pandas_udf("ids binary, decoded string")
    def convert(texts: pd.Series) -> pd.DataFrame:
        both = codec(model_path)
        parts = (both.encode(list(texts[at:at + TEXTS_AT_ONCE])) for at in range(0, len(texts), TEXTS_AT_ONCE))
        return pd.DataFrame([(ids, both.decode(ids)) for part in parts for ids in part], columns=["ids", "decoded"])

    return convert(text)


def decode_column(ids: Column | str, model_path: str) -> Column:
    """The text of such a binary; null stays null."""
    @F.pandas_udf("string")
    def decode(packed: pd.Series) -> pd.Series:
        return pd.Series([None if p is None else codec(model_path).decode(p) for p in packed], dtype="object")

    return decode(ids)


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """``(doc_id, ids, n_tokens, decoded)``, one row per row of ``docs``; see :func:`round_trip_column`.

    Null and empty texts have the begin and the end id alone.  Repeated rows and
    null ids each get a row.  Only ``doc_id`` and ``text`` are read.
    """
    both = docs.select("doc_id", round_trip_column("text", model_path).alias("both"))
    return both.select("doc_id", "both.ids", (F.octet_length("both.ids") / 4).cast("long").alias("n_tokens"),
                       "both.decoded")
