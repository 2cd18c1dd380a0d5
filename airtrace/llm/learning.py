"""Shared classifier utilities: fold assignment, bounded training samples and calibration."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, xxhash64

from airtrace.operators.kernels import register_module_by_value
from airtrace.operators.ranking import first_per_group
from airtrace.scratch import Materializer

register_module_by_value(__name__)


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_documents: int, store: Materializer
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for up to ``max_documents`` hash-sampled documents.

    Labels other than 0 and 1, conflicting labels and labels with no matching document are ignored.
    Rows with the same id are deduplicated, keeping the text that sorts first.
    """
    valid_labels = (
        labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"), F.max("label").alias("highest"))
        .filter(col("label") == col("highest"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
    )
    sampled = valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_documents)
    texts = documents.select("doc_id", coalesce("text", lit("")).alias("text"))
    labelled = texts.join(broadcast(store(sampled.select("doc_id", "label"))), "doc_id")
    return first_per_group(labelled, ["doc_id"], [col("text")])


@dataclass(frozen=True)
class Calibration:
    """Logistic model that maps a few features per row to a calibrated probability."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, counts: np.ndarray | None = None
    ) -> "Calibration":
        """Fit Platt scaling, weighting row ``i`` as ``counts[i]`` examples.

        Label smoothing keeps the weights finite if the classes are separable or one is missing.
        With no examples, every probability is 0.5.
        """
        counts = np.ones(len(labels)) if counts is None else counts
        positives = counts[labels == 1].sum()
        negatives = counts[labels == 0].sum()
        targets = np.where(
            labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
        )
        design = np.column_stack([features, np.ones(len(labels))])
        ridge = 1e-6 * np.eye(design.shape[1])

        def loss(coefs: np.ndarray) -> float:
            logits = design @ coefs
            return (
                counts @ (np.logaddexp(0, logits) - targets * logits)
                + coefs @ ridge @ coefs / 2
            )

        weights = np.zeros(design.shape[1])
        improvement = np.inf
        while improvement > 1e-9:
            probs = _sigmoid(design @ weights)
            gradient = design.T @ (counts * (probs - targets)) + ridge @ weights
            hessian = (design.T * counts * probs * (1 - probs)) @ design + ridge
            step = np.linalg.solve(hessian, gradient)
            while (improvement := loss(weights) - loss(weights - step)) < 0:
                step /= 2
            weights -= step
        return cls(weights[:-1], float(weights[-1]))

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of features."""
        return _sigmoid((features * self.weights).sum(axis=1) + self.bias)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
