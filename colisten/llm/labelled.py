"""Bounded samples of labelled documents, and the split that holds some out."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HELD_OUT_OF = 5


def held_out() -> Column:
    """Whether a document's labels are kept from training: one id in five, by checksum.

    Documents with a null id are never held out, and never have labels.
    """
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_OF == 0, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, values: list[Column], limit: int) -> pd.DataFrame:
    """``values`` and the 0/1 ``label`` of at most ``limit`` labelled documents.

    The sample is drawn by a hash of the id from the ids that aren't held out.
    An id with several labels counts as 1 if any of them is.
    """
    chosen = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
              .groupBy(F.col("doc_id").alias("_labelled")).agg(F.max(label).alias("_label"))
              .orderBy(F.xxhash64("_labelled"), "_labelled").limit(limit))
    # The limit above bounds the side that is broadcast.
    joined = docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("_labelled"))
    return joined.select(F.col("_label").alias("label"), *values).toArrow().to_pandas()


def probability(margins: np.ndarray | pd.Series, slope: float, shift: float) -> np.ndarray:
    """Logistic function of a scaled margin."""
    return 1 / (1 + np.exp(-np.clip(slope * np.asarray(margins, float) + shift, -40, 40)))


def calibrate(margins: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """``(slope, shift)`` that turn margins into probabilities, by Newton's method."""
    positive = labels.sum()
    target = np.where(labels == 1, (positive + 1) / (positive + 2), 1 / (len(labels) - positive + 2))
    x = np.column_stack([margins, np.ones(len(margins))])
    w = np.zeros(2)
    for _ in range(steps):
        p = probability(margins, *w)
        slope = x.T @ (p - target) + 1e-3 * w
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        w = w - np.linalg.solve(curve, slope)
    return float(w[0]), float(w[1])
