"""Conversion of class logits to sentiment labels and signed scores."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SENTIMENT_LABELS = ("Negative", "Neutral", "Positive")


def top_class(logits: Column, labels: Sequence[str]) -> Column:
    """Return the label with the highest logit (argmax). Ties resolve to the first label."""
    return F.element_at(
        F.lit(list(labels)), F.array_position(logits, F.array_max(logits)).cast("int")
    )


def top_probability(logits: Column, num_classes: int) -> Column:
    """Return the softmax probability of the top class. The maximum logit is subtracted to prevent overflow."""
    return 1 / sum(
        F.exp(logits[index] - F.array_max(logits)) for index in range(num_classes)
    )


def signed_sentiment(label: Column, probability: Column) -> Column:
    """Return the probability rounded to three decimals for Positive, its negation for Negative and 0 for Neutral."""
    magnitude = F.bround(probability, 3)
    return (
        F.when(label == "Positive", magnitude)
        .when(label == "Negative", -magnitude)
        .otherwise(0.0)
    )


def tone_counts(*labels: str) -> list[Column]:
    """Return a `<label>_count` aggregate for each of the sentiment `labels`."""
    return [
        F.count_if(F.col("tone") == label).alias(f"{label.lower()}_count")
        for label in labels
    ]
