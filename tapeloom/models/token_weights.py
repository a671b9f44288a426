"""Linear sentiment model defined by a table of token weights."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeloom.functions.text import null_to_empty, title_digest, tokens
from tapeloom.operators.skew import balanced_join

WEIGHT_COLUMNS = {
    "Negative": "w_negative",
    "Neutral": "w_neutral",
    "Positive": "w_positive",
}


class TokenWeightModel:
    """Bag-of-words model in which each token occurrence adds its weights to the class logits.

    `columns` maps each label, in logit order, to its column in `weights`. Titles are truncated to the first
    `max_tokens` tokens, matching the language models that this model substitutes for.
    """

    def __init__(
        self,
        weights: DataFrame,
        columns: Mapping[str, str] = WEIGHT_COLUMNS,
        max_tokens: int = 512,
    ):
        self.labels = tuple(columns)
        self.weights = weights.select("token", *columns.values())
        self.max_tokens = max_tokens

    def with_logits(self, df: DataFrame) -> DataFrame:
        """Add a `logits` column, scoring each distinct title once. Joining the weights allows any vocabulary size."""
        title = null_to_empty(F.col("title"))
        with_digest = df.withColumn("_digest", title_digest(title))
        titles = with_digest.groupBy("_digest").agg(F.first("title").alias("title"))
        title_tokens = titles.select(
            "_digest",
            F.explode_outer(F.slice(tokens(title), 1, self.max_tokens)).alias("token"),
        )
        weighted_tokens = balanced_join(
            title_tokens, self.weights, ["token"], "_digest", "left"
        )
        weight_sums = [
            F.coalesce(F.sum(name), F.lit(0.0)) for name in self.weights.columns[1:]
        ]
        logits = weighted_tokens.groupBy("_digest").agg(
            F.array(*weight_sums).alias("logits")
        )
        return balanced_join(
            with_digest, logits, ["_digest"], F.struct(*df.columns), "left"
        ).drop("_digest")
