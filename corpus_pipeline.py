"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, root)`` and returns the documents it keeps,
with their columns; the last one returns where each piece of each document
lies in the training sequences.  ``root`` is the folder of the stored tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from colisten.llm import decontamination, line_dedup, packing, quality_rules, simhash
from colisten.session import materialize
from colisten.sources.tables import load


def apply_quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the current rule policy rejects."""
    return quality_rules.keep_good(docs, policy="corpus-1")


def delete_shared_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Delete blocks of lines that an earlier document has; drop what is emptied."""
    return line_dedup.keep_new_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.keep_one_per_group(docs, shingle_words=3, max_distance=2)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontamination.drop_contaminated(docs, load(spark, root, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Lay the documents' token pieces out in sequences of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(docs, tokenizer, capacity=2048).drop("ids")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", delete_shared_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_texts),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, each written before the next."""
    docs = load(spark, root, "documents")
    for name, stage in STAGES:
        docs, _ = materialize(stage(spark, docs, root), name)
    return docs
