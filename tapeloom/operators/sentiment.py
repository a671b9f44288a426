"""Score titles with a supplied model and aggregate sentiment per company and per day."""

from collections.abc import Sequence
from itertools import product
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeloom.functions.tones import (
    SENTIMENT_LABELS,
    signed_sentiment,
    tone_counts,
    top_class,
    top_probability,
)
from tapeloom.functions.windows import symbol_date_window
from tapeloom.operators.days import aggregate_trailing_days
from tapeloom.operators.phrases import company_mentions
from tapeloom.workspace import materialize


class SentimentModel(Protocol):
    """A title classifier. `labels` lists its classes in the same order as its logits."""

    labels: Sequence[str]

    def with_logits(self, titles: DataFrame) -> DataFrame:
        """Add the array column `logits` computed from `title`. Null titles are treated as empty strings."""


def with_sentiment(titles: DataFrame, model: SentimentModel) -> DataFrame:
    """Add each title's predicted `tone`, its `probability` and the signed `sentiment` score."""
    if sorted(model.labels) != sorted(SENTIMENT_LABELS):
        raise ValueError(
            f"A model's labels must be {', '.join(SENTIMENT_LABELS)} in some order, not {list(model.labels)}"
        )
    logits = F.col("logits")
    return (
        model.with_logits(titles)
        .withColumns(
            {
                "tone": top_class(logits, model.labels),
                "probability": top_probability(logits, len(SENTIMENT_LABELS)),
            }
        )
        .withColumn("sentiment", signed_sentiment(F.col("tone"), F.col("probability")))
        .drop("logits")
    )


def symbol_sentiment(
    stories: DataFrame, listings: DataFrame, model: SentimentModel
) -> DataFrame:
    """Aggregate story counts and mean sentiment per company and day. A story counts once per company it mentions.

    Stories are tagged first, so inference is skipped for those that mention no company.
    """
    mentions = company_mentions(stories.select("article_id", "title"), listings)
    article_symbols = mentions.groupBy("article_id").agg(
        F.collect_set("symbol").alias("symbols")
    )
    return (
        with_sentiment(
            materialize(stories.join(article_symbols, "article_id"), "company-stories"),
            model,
        )
        .withColumn("symbol", F.explode("symbols"))
        .groupBy("symbol", "news_date")
        .agg(
            F.count("*").alias("headline_count"),
            *tone_counts("Positive", "Negative"),
            F.avg("sentiment").alias("mean_sentiment"),
        )
    )


def market_sentiment(
    stories: DataFrame, model: SentimentModel, trend_days: int = 7
) -> DataFrame:
    """Aggregate story counts and mean sentiment per day, with a story-weighted mean over the trailing `trend_days`."""
    daily_sentiment = (
        with_sentiment(stories, model)
        .groupBy("news_date")
        .agg(
            F.count("*").alias("headline_count"),
            *tone_counts(*SENTIMENT_LABELS),
            F.avg("sentiment").alias("mean_sentiment"),
        )
    )
    daily_columns = [name for name in daily_sentiment.columns if name != "news_date"]
    trend = F.sum(F.col("mean_sentiment") * F.col("headline_count")) / F.sum(
        "headline_count"
    )
    trend_name = f"mean_sentiment_{trend_days}d"
    return aggregate_trailing_days(
        daily_sentiment,
        [],
        "news_date",
        trend_days,
        daily_columns,
        trend.alias(trend_name),
    )


def detect_news_bursts(
    daily_sentiment: DataFrame,
    prior_days: int = 14,
    factor: int = 3,
    min_count: int = 5,
) -> DataFrame:
    """Return the `symbol_sentiment` rows whose count exceeds `factor` times the company's mean over `prior_days`."""
    count = F.col("headline_count")
    prior_window = symbol_date_window(F.unix_date("news_date")).rangeBetween(
        -prior_days, -1
    )
    return (
        daily_sentiment.withColumn(
            "prior_count", F.coalesce(F.sum(count).over(prior_window), F.lit(0))
        )
        .filter(
            (count >= min_count) & (prior_days * count > factor * F.col("prior_count"))
        )
        .select(
            "symbol", "news_date", "headline_count", "prior_count", "mean_sentiment"
        )
    )


def filter_valid_labels(labels: DataFrame) -> DataFrame:
    """Return the ground-truth labels that have a non-null title and one of the three valid tones."""
    return labels.filter(
        F.col("title").isNotNull() & F.col("tone").isin(*SENTIMENT_LABELS)
    )


def confusion_matrix(labels: DataFrame, model: SentimentModel) -> DataFrame:
    """Count each pair of actual and predicted tones. The shares on the diagonal are recall and precision."""
    scored = with_sentiment(
        filter_valid_labels(labels).select("title", F.col("tone").alias("given")), model
    )
    cells = []
    for actual, predicted in product(SENTIMENT_LABELS, SENTIMENT_LABELS):
        is_actual = F.col("given") == actual
        is_predicted = F.col("tone") == predicted
        count = F.count_if(is_actual & is_predicted)
        cells.append(
            F.struct(
                F.lit(actual).alias("tone"),
                F.lit(predicted).alias("predicted_tone"),
                count.alias("row_count"),
                F.try_divide(count, F.count_if(is_actual)).alias("share_of_tone"),
                F.try_divide(count, F.count_if(is_predicted)).alias(
                    "share_of_predicted"
                ),
            )
        )
    return scored.agg(F.array(*cells).alias("cells")).select(F.inline("cells"))
