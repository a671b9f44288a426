"""Shared utilities for the supervised classifiers: bounded sampling of labelled texts and a linear hinge-loss solver."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeloom.llm.corpus import select_id_and_text

# Maps margins of -1 and 1 to scores of about 0.05 and 0.95.
SCORE_SLOPE = 3.0


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, per_class: int
) -> DataFrame:
    """Return (doc_id, text, label) for at most `per_class` documents per label, sampled by a hash of the id.

    `labels` has `doc_id` and `label`. Labels other than 0 and 1, ids with conflicting labels and ids without a document
    are dropped. Rows that share an id are deduplicated, keeping the one whose text sorts first.
    """
    texts = select_id_and_text(docs)
    valid_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"), F.max("label").alias("highest"))
        .filter(F.col("label") == F.col("highest"))
        .join(texts.select("doc_id").distinct(), "doc_id", "left_semi")
        .select("doc_id", "label")
    )
    id_hash = F.xxhash64("doc_id")
    negatives, positives = (
        valid_labels.filter(F.col("label") == label).orderBy(id_hash).limit(per_class)
        for label in (0, 1)
    )
    return (
        texts.join(F.broadcast(negatives.union(positives)), "doc_id")
        .withColumn(
            "copy", F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
        )
        .filter(F.col("copy") == 1)
        .drop("copy")
    )


def fit_linear_svm(
    rows: Sequence[tuple[np.ndarray | slice, np.ndarray]],
    labels: np.ndarray,
    num_features: int,
    cost: float,
    tolerance: float = 0.05,
    max_iter: int = 200,
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM by dual coordinate descent (Hsieh et al., 2008) and return its weights and bias.

    Each row is (columns, values), and each label is 0 or 1. Rows whose dual variable stays at a bound are skipped until
    the others have converged (shrinking). Empty input returns zero weights and bias.
    """
    weights, bias = np.zeros(num_features), 0.0
    signs = np.where(labels, 1.0, -1.0).tolist()
    hessian_diag = [float(values @ values) + 1 for _, values in rows]
    duals = [0.0] * len(rows)
    rng = np.random.default_rng(0)
    active_rows = range(len(rows))
    for _ in range(max_iter):
        updated_rows, max_gradient = [], 0.0
        for row in rng.permutation(active_rows).tolist():
            columns, values = rows[row]
            gradient = signs[row] * (float(weights[columns] @ values) + bias) - 1
            new_dual = min(max(duals[row] - gradient / hessian_diag[row], 0.0), cost)
            if new_dual != duals[row]:
                delta = (new_dual - duals[row]) * signs[row]
                weights[columns] += delta * values
                bias += delta
                duals[row], max_gradient = new_dual, max(max_gradient, abs(gradient))
                updated_rows.append(row)
        if max_gradient < tolerance and len(active_rows) == len(rows):
            break
        active_rows = updated_rows if max_gradient >= tolerance else range(len(rows))
    return weights, bias


def margin_to_score(margins: np.ndarray) -> np.ndarray:
    """Map margins to ranking scores in [0, 1], with 0.5 at the decision boundary. Not calibrated probabilities."""
    return (1 + np.tanh(SCORE_SLOPE * margins / 2)) / 2
