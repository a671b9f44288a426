"""Weak supervision: estimate the accuracy of labelers that vote 1, -1 or 0 (abstain), without ground-truth labels.

Implements the data programming model (Ratner et al., 2016). Labelers are conditionally independent given the true
label, each has its own error rate, and abstentions carry no information. The class prior is uniform, so a single-class
corpus is not split in two. Fitting needs only the count of each vote pattern, which Spark aggregates over all rows.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Prior for each labeler: a pseudo-count of votes and their accuracy.
PRIOR_VOTES, PRIOR_ACCURACY = 10, 0.8
# Labelers are assumed to be better than chance but never perfect.
LEAST_ACCURACY, GREATEST_ACCURACY = 0.55, 0.999
MOST_ROUNDS, TOLERANCE = 500, 1e-9


def vote(yes: Column | None = None, no: Column | None = None) -> Column:
    """Return -1 where `no` is true, otherwise 1 where `yes` is true, otherwise 0. Null conditions count as false."""
    yes, no = (
        F.lit(False) if condition is None else condition for condition in (yes, no)
    )
    return F.when(no, -1).when(yes, 1).otherwise(0)


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


@dataclass(frozen=True)
class LabelModel:
    """Label model holding the estimated accuracy of each labeler."""

    accuracies: np.ndarray

    @classmethod
    def fit(cls, patterns: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Fit the model by expectation-maximisation, given one row of votes per pattern and each pattern's count."""
        model = cls(np.full(patterns.shape[1], PRIOR_ACCURACY))
        vote_counts = counts @ np.abs(patterns)
        for _ in range(MOST_ROUNDS):
            expected_correct = (
                vote_counts + (counts * model.expected_truth(patterns)) @ patterns
            ) / 2
            accuracies = (expected_correct + PRIOR_VOTES * PRIOR_ACCURACY) / (
                vote_counts + PRIOR_VOTES
            )
            prev_model = model
            model = cls(np.clip(accuracies, LEAST_ACCURACY, GREATEST_ACCURACY))
            if np.abs(model.accuracies - prev_model.accuracies).max() < TOLERANCE:
                break
        return model

    @property
    def weights(self) -> np.ndarray:
        """The log-odds weight of each labeler's vote."""
        return np.log(self.accuracies / (1 - self.accuracies))

    def expected_truth(self, patterns: np.ndarray) -> np.ndarray:
        """Return the posterior mean of the true label, in [-1, 1], for each row of votes."""
        return np.tanh(patterns @ self.weights / 2)

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that the true label is 1, given an array column of votes."""
        return sigmoid(
            sum(
                votes[index] * weight
                for index, weight in enumerate(self.weights.tolist())
            )
        )
