"""Queries that train models on the stored data and evaluate them on holdout sets."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeloom.models import autoregression, clusters, factor, forecasts
from tapeloom.models.classifier import HeadlineClassifier
from tapeloom.operators import sentiment
from tapeloom.operators.entity_sentiment import company_sentiment, mark_company_context
from tapeloom.operators.headlines import distinct_articles
from tapeloom.operators.sentiment import SentimentModel
from tapeloom.plans.common import (
    clean_bars,
    daily_returns,
    read,
    read_inputs,
    resolve_model,
)
from tapeloom.workspace import new_temp_path, materialize

# Default start dates of the holdout periods.
LABELS_TEST_FROM = date(2025, 4, 1)
PRICES_TEST_FROM = date(2025, 2, 1)


def train_sentiment_classifier(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    test_from: date = LABELS_TEST_FROM,
) -> DataFrame:
    """Train on manual labels before `test_from`, save the model, then reload it and score the holdout set."""
    labels = sentiment.filter_valid_labels(read(spark, data_dir, "headline_labels"))
    return _train_and_score_holdout(labels, ["label_id"], model_dir, test_from)


def train_entity_classifier(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    test_from: date = LABELS_TEST_FROM,
) -> DataFrame:
    """Train an entity-level sentiment classifier on company labels before `test_from` and score the holdout set."""
    labels, listings = read_inputs(spark, data_dir, "entity_labels", "listings")
    examples = materialize(
        mark_company_context(
            sentiment.filter_valid_labels(labels), listings, "label_id"
        ),
        "company-labels",
    )
    return _train_and_score_holdout(
        examples, ["label_id", "symbol"], model_dir, test_from
    )


def _train_and_score_holdout(
    labels: DataFrame, key_columns: list[str], model_dir: str | None, test_from: date
) -> DataFrame:
    is_holdout = F.col("labelled_on") >= F.lit(test_from)
    model_dir = model_dir or new_temp_path(labels.sparkSession, "classifier")
    HeadlineClassifier.train(labels.filter(~is_holdout)).save(model_dir)
    holdout = labels.filter(is_holdout).withColumnRenamed("tone", "given")
    return sentiment.with_sentiment(holdout, HeadlineClassifier.load(model_dir)).select(
        *key_columns,
        F.col("given").alias("tone"),
        F.col("tone").alias("predicted_tone"),
        "probability",
        "sentiment"
    )


def evaluate_sentiment_model(
    spark: SparkSession, data_dir: str, model: SentimentModel | None = None
) -> DataFrame:
    """Compute the model's confusion matrix against the manual labels, which also reveals an incorrect label order."""
    return sentiment.confusion_matrix(
        read(spark, data_dir, "headline_labels"), resolve_model(spark, data_dir, model)
    )


def entity_level_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score sentiment per company, so companies in the same headline can receive different scores."""
    archive, listings, labels = read_inputs(
        spark, data_dir, "headlines", "listings", "headline_labels"
    )
    return company_sentiment(
        distinct_articles(archive, "title"), listings, HeadlineClassifier.train(labels)
    )


def predict_next_day_direction(
    spark: SparkSession, data_dir: str, test_from: date = PRICES_TEST_FROM
) -> DataFrame:
    """Predict the probability that each symbol's next close is higher, for dates in the holdout period."""
    return forecasts.next_day_direction(clean_bars(spark, data_dir), test_from)


def forecast_volatility(
    spark: SparkSession, data_dir: str, test_from: date = PRICES_TEST_FROM
) -> DataFrame:
    """Forecast each symbol's volatility over the next five bars, for dates in the holdout period."""
    return forecasts.next_volatility(clean_bars(spark, data_dir), test_from)


def fit_return_autoregression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an AR(3) model per symbol that predicts the next return from the previous three."""
    return autoregression.fit_autoregressions(daily_returns(spark, data_dir))


def cluster_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into five clusters by drift, volatility and trading volume."""
    return clusters.with_clusters(
        clusters.compute_cluster_features(clean_bars(spark, data_dir))
    )


def market_factor_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's loading on the dominant common factor of daily returns."""
    return factor.compute_factor_loadings(daily_returns(spark, data_dir))
