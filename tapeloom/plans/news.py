"""Queries that filter, tag and score the headline archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeloom.models.pretrained import PretrainedModel
from tapeloom.operators import graphs, headlines, phrases, sentiment, sketches
from tapeloom.operators.co_mentions import co_mention_links
from tapeloom.operators.sentiment import SentimentModel
from tapeloom.plans.common import (
    daily_company_sentiment,
    open_store,
    read,
    read_inputs,
    resolve_model,
)
from tapeloom.sources.news_feeds import COMPANY_FEED, FEEDS


def dedup_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate articles by exact title, keeping the first received and adding the title hash."""
    return headlines.deduplicate_titles(read(spark, data_dir, "headlines"))


def news_topic_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return domestic English-language business news that matches any search phrase, tagged with its topics."""
    return phrases.filter_news_by_topic(
        *read_inputs(spark, data_dir, "headlines", "topic_phrases")
    )


def same_day_company_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return company feed articles about listed symbols that were published on the request date."""
    archive, listings = read_inputs(spark, data_dir, "headlines", "listings")
    return headlines.same_day_news(
        archive.filter(F.col("provider_rank") == COMPANY_FEED.rank), listings
    )


def score_headlines(
    spark: SparkSession, data_dir: str, model: SentimentModel | None = None
) -> DataFrame:
    """Return each article's predicted tone, that tone's probability and the signed sentiment score."""
    articles = headlines.distinct_articles(read(spark, data_dir, "headlines"), "title")
    return sentiment.with_sentiment(
        articles, resolve_model(spark, data_dir, model)
    ).drop("title")


def score_headlines_pretrained(
    spark: SparkSession, data_dir: str, model_dir: str
) -> DataFrame:
    """Run `score_headlines` with the pretrained language model in `model_dir`."""
    return score_headlines(spark, data_dir, PretrainedModel(spark, model_dir))


def tag_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each article with the listed companies it mentions."""
    archive, listings = read_inputs(spark, data_dir, "headlines", "listings")
    return phrases.tag_companies(
        headlines.distinct_articles(archive, "title"), listings
    )


def daily_symbol_sentiment(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    model: SentimentModel | None = None,
) -> DataFrame:
    """Aggregate raw headlines into one sentiment score per symbol and day, and overwrite the stored table."""
    return (
        open_store(spark, store_dir)
        .symbol_sentiment()
        .replace(daily_company_sentiment(spark, data_dir, model))
    )


def daily_market_sentiment(
    spark: SparkSession, data_dir: str, model: SentimentModel | None = None
) -> DataFrame:
    """Compute daily market-wide sentiment and its seven-day trend."""
    stories = headlines.select_stories(read(spark, data_dir, "headlines"))
    return sentiment.market_sentiment(stories, resolve_model(spark, data_dir, model))


def news_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days with unusually high news volume for each company."""
    return sentiment.detect_news_bursts(daily_company_sentiment(spark, data_dir))


def feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the titles shared by each pair of feeds and report which feed delivers them first."""
    return headlines.feed_overlaps(
        read(spark, data_dir, "headlines"), [feed.rank for feed in FEEDS]
    )


def approx_distinct_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feed's distinct title count per day and over the trailing week."""
    return sketches.estimate_distinct_titles(read(spark, data_dir, "headlines"))


def co_mention_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group companies by their connected component in the co-mention graph."""
    archive, listings = read_inputs(spark, data_dir, "headlines", "listings")
    return graphs.connected_components(
        listings.select("symbol"), co_mention_links(archive, listings)
    )


def co_mention_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's PageRank in the co-mention graph."""
    return graphs.page_rank(
        co_mention_links(*read_inputs(spark, data_dir, "headlines", "listings"))
    )
