"""Shared model training utilities: bounded sampling of labelled documents and the Adam optimiser."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.batches import select_texts
from quayside.llm.joins import MaterializedTable


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for a deterministic sample of at most ``max_examples`` labels.

    Labels other than 0 and 1, and labels with a null ``doc_id``, are ignored.
    """
    valid_labels = labels.select(
        F.col("doc_id").cast("bigint"),
        F.col(label_col).try_cast("double").alias("label"),
    )
    valid_labels = valid_labels.filter(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    ).withColumn("label", F.col("label").cast("int"))
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id"), "label").limit(
        max_examples
    )
    return MaterializedTable(sampled_labels).join_to_texts(
        select_texts(docs), ["doc_id"], "inner"
    )


def log_sum_exp(values: np.ndarray, axis: int) -> np.ndarray:
    max_values = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - max_values).sum(axis=axis)) + max_values.squeeze(axis)


def sum_rows_by_group(
    group_ids: np.ndarray, rows: np.ndarray, num_groups: int
) -> np.ndarray:
    """Sum ``rows`` by group id. Row ``g`` of the result is the total for group ``g``."""
    return np.stack(
        [np.bincount(group_ids, values, num_groups) for values in rows.T], axis=1
    ).astype(float)


class Adam:
    """Updates a parameter array in place. See Kingma and Ba, "Adam: A Method for Stochastic Optimization" (2015)."""

    def __init__(self, params: np.ndarray) -> None:
        self._values = params
        self._mean = np.zeros_like(params)
        self._square = np.zeros_like(params)
        self._steps = 0

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.001 * (gradient**2 - self._square)
        denominator = np.sqrt(self._square / (1 - 0.999**self._steps)) + 1e-8
        self._values -= (
            learning_rate / (1 - 0.9**self._steps) * self._mean / denominator
        )
