"""Shared classifier utilities: label cleaning, size-bounded training samples, and an optimiser."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandgrid.llm.corpus import doc_id, doc_key, text_or_empty
from demandgrid.operators.joins import join_skewed
from demandgrid.sources.scratch import materialize


def in_fold(fold: int, folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``folds``, is ``fold``. Null ids are in no fold."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False)
    )


def get_consistent_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one binary ``label`` per ``doc_id``, dropping null or non-binary labels and ids with conflicting ones."""
    valid_df = labels.select(doc_id(), F.col(column).cast("int").alias("label")).filter(
        F.col("label").isin(0, 1)
    )
    label_ranges = valid_df.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return label_ranges.filter(F.col("label") == F.col("highest")).select(
        "doc_id", "label"
    )


def sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int | None = None
) -> DataFrame:
    """Sample distinct, untruncated ``text`` values with their ``label``, up to ``max_rows`` and ``max_bytes``.

    Rows are selected in order of their text hash, which is returned as ``order``.
    """
    text_hash = F.xxhash64(text_or_empty()).alias("order")
    doc_sizes = docs.select(
        doc_id(), doc_key(), text_hash, F.octet_length(text_or_empty()).alias("size")
    )
    candidates = join_skewed(doc_sizes, labels, ["doc_id"]).groupBy("order", "size")
    sample = (
        candidates.agg(F.min(F.struct("doc_key", "label")).alias("first"))
        .orderBy("order")
        .limit(max_rows)
    )
    if max_bytes is not None:
        running_bytes = F.sum("size").over(Window.orderBy("order")).alias("so_far")
        sample = (
            sample.filter(F.col("size") <= max_bytes)
            .select("*", running_bytes)
            .filter(F.col("so_far") <= max_bytes)
        )
    sample = F.broadcast(materialize(sample.select("order", "first.*")))
    texts = docs.select(doc_key(), text_or_empty().alias("text")).join(
        sample, "doc_key"
    )
    return texts.select("order", "text", "label").dropDuplicates(["order"])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * np.asarray(logits, np.float64))


def prior_logit(labels: np.ndarray) -> float:
    """Return the log odds of label 1 with add-one (Laplace) smoothing, which is 0 if there are no labels."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


class Adam:
    """Adam optimiser (Kingma and Ba) with the default decay rates. Updates the parameter arrays in place."""

    def __init__(self, parameters: Sequence[np.ndarray], rate: float):
        self.parameters = parameters
        self.rate = rate
        self.steps = 0
        self.means = [np.zeros_like(parameter) for parameter in parameters]
        self.squares = [np.zeros_like(parameter) for parameter in parameters]

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        self.steps += 1
        step_size = self.rate * (1 - 0.999**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for parameter, gradient, mean, mean_sq in zip(
            self.parameters, gradients, self.means, self.squares, strict=True
        ):
            mean += 0.1 * (gradient - mean)
            mean_sq += 0.001 * (gradient**2 - mean_sq)
            parameter -= step_size * mean / (np.sqrt(mean_sq) + 1e-8)
