"""Quality rules kept as a ledger of measurements and failure bits.

Every rule is evaluated once per document.  The ledger row holds the
measurements and one long whose bit *i* says that rule *i* failed.  A policy is
a named, versioned set of rules, so applying one, comparing two or asking what
a single rule costs is bit arithmetic on the ledger; no text is read again.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper_words")

# Rule names in bit order, each with the condition under which a document fails.
# New rules go to the end, so that stored ledgers keep their meaning.
RULES = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
    "shouting": "2 * n_upper_words > n_words",
}
POLICIES = {
    "base-1": ("few_words", "repeated_phrases"),
    "corpus-1": tuple(RULES),
}

_SPACE = b" \t\n\r\x0b\x0c"


def measure_text(text: str | None) -> tuple[int, ...]:
    """The values of :data:`MEASURES` for one whole text; all 0 for null."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    solid = raw.translate(None, _SPACE)
    continuation = np.count_nonzero((np.frombuffer(solid, np.uint8) & 0xC0) == 0x80)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        times = Counter(windows)
        twice = np.fromiter((times[w] > 1 for w in windows), bool, len(windows))
        covered = np.zeros(len(words), bool)
        for shift in range(3):
            covered[shift:shift + len(twice)] |= twice
        repeated = int(covered.sum())
    return (len(words), len(solid) - int(continuation), len(solid) - len(solid.translate(None, b"#*$%&|<>")),
            len(lines) - len(set(lines)), repeated, len(lines), sum(map(bytes.isupper, words)))


@F.pandas_udf(StructType([StructField(m, LongType()) for m in MEASURES]))
def _measure(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([measure_text(t) for t in texts], columns=list(MEASURES), dtype="int64")


def policy_mask(policy: str) -> int:
    """The bits of the rules that belong to ``policy``."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def ledger(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per document: the columns ``keep`` (default ``doc_id``), a struct
    ``measures`` and the long ``failed`` with one bit per failed rule.

    Null, empty and blank texts measure 0 and fail ``few_words``.  Repeated
    rows are judged one by one, null ids stay null.
    """
    measured = docs.select(*[F.col(f"`{c}`") for c in keep or ["doc_id"]], _measure("text").alias("measures"))
    fields = {m: f"measures.{m}" for m in MEASURES}
    bits = F.lit(0).cast("long")
    for bit, condition in enumerate(RULES.values()):
        for name, field in fields.items():
            condition = condition.replace(name, field)
        bits = bits.bitwiseOR(F.when(F.expr(condition), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long"))
    return measured.withColumn("failed", bits)


def rejected(policy: str, failed: str = "failed") -> Column:
    """Whether ``policy`` rejects a ledger row."""
    return F.col(failed).bitwiseAND(F.lit(policy_mask(policy))) != 0


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """``(rule, failed, only_this_rule)`` for each rule of ``policy`` over a ledger.

    ``only_this_rule`` counts the documents that would come back if the rule
    were dropped.  The ledger shrinks to one count per bit pattern first.
    """
    patterns = rows.groupBy(F.col("failed").bitwiseAND(F.lit(policy_mask(policy))).alias("bits")).count()
    names = list(RULES)
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << names.index(r)).cast("long").alias("bit"))
                      for r in POLICIES[policy]])
    hit = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return (patterns.select("bits", "count", F.explode(rules).alias("r"))
            .groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(hit, F.col("count")).otherwise(0)).alias("failed"),
                 F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("only_this_rule")))


def keep_good(docs: DataFrame, policy: str = "corpus-1") -> DataFrame:
    """The rows of ``docs`` that ``policy`` accepts, with all their columns."""
    names = docs.columns
    whole = docs.select(F.struct("*").alias("doc"), "text")
    return ledger(whole, keep=["doc"]).where(~rejected(policy)).select(*[F.col(f"doc.`{c}`") for c in names])
