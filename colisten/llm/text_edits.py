"""Cut numbered parts out of documents' texts.

Operators that delete lines or sentences first find the part numbers to drop,
as a small table keyed by document, and then apply them here in one join.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def document_key() -> Column:
    """Orders documents by ``doc_id``, nulls first; a hash of the text tells apart rows that share an id."""
    return F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"))


def cut_parts(docs: DataFrame, gone: DataFrame, split: Callable[[str], list[str]], glue: str) -> DataFrame:
    """``(doc, text, n_removed)``: each row as a struct, and its text without the parts in ``gone``.

    ``gone`` holds ``doc`` (a :func:`document_key`) and ``gone``, an array of
    part numbers; ``split`` cuts a text into parts that ``glue`` joins again.
    """
    @F.pandas_udf("string")
    def cut(texts: pd.Series, numbers: pd.Series) -> pd.Series:
        def one(text, drop):
            if text is None or drop is None:
                return None
            drop = set(drop.tolist())
            return glue.join(part for i, part in enumerate(split(text)) if i not in drop)

        return pd.Series([one(*x) for x in zip(texts, numbers)], dtype="object")

    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_hash"))
    # The parts to drop grow with the corpus, so they are never broadcast.
    flat = gone.select("doc.id", "doc.text_hash", "gone").hint("merge")
    joined = rows.join(flat, F.col("_id").eqNullSafe(F.col("id")) & (F.col("_hash") == F.col("text_hash")), "left")
    edited = cut(F.when(F.col("gone").isNotNull(), F.col("doc.text")), "gone")
    return joined.select("doc", F.when(F.col("gone").isNull(), F.col("doc.text")).otherwise(edited).alias("text"),
                         F.coalesce(F.size("gone"), F.lit(0)).alias("n_removed"))


_SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n\s*")


def split_sentences(text: str) -> list[str]:
    """Sentences with the white space after them; joined, they are ``text`` again."""
    ends = [m.end() for m in _SENTENCE_END.finditer(text)]
    return [text[a:b] for a, b in zip([0, *ends], [*ends, len(text)]) if a < b]
