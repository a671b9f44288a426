"""Headline deduplication and selection. Titles must match exactly, including case, whitespace and Unicode form."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeloom.functions.text import null_to_empty, title_hash
from tapeloom.functions.tickers import symbol_of
from tapeloom.functions.times import is_recent, utc_day
from tapeloom.functions.windows import market_date_window, so_far
from tapeloom.operators.merge import keep_first

ARRIVAL_ORDER = ["received_at", "provider_rank", "article_id"]
FEED_ORDER = ["provider_rank", "response_id", "item_no"]


def distinct_articles(headlines: DataFrame, *columns: str) -> DataFrame:
    """Select `article_id` and `columns`, dropping duplicate deliveries."""
    return headlines.select("article_id", *columns).distinct()


def deduplicate_titles(headlines: DataFrame) -> DataFrame:
    """Return the first article received for each title, with the title's hash and distinct article count."""
    first_article = F.min(F.struct(*ARRIVAL_ORDER, "published")).alias("first")
    return (
        headlines.groupBy(null_to_empty(F.col("title")).alias("title"))
        .agg(first_article, F.count_distinct("article_id").alias("copies"))
        .select(
            title_hash(F.col("title")).alias("title_hash"),
            "title",
            "first.article_id",
            "first.provider_rank",
            "first.published",
            "first.received_at",
            "copies",
        )
    )


def select_stories(headlines: DataFrame) -> DataFrame:
    """Deduplicate by title, then return (article_id, title, news_date) for articles with a publication time."""
    stories = deduplicate_titles(headlines).filter(F.col("published").isNotNull())
    return stories.select(
        "article_id", "title", utc_day(F.col("published")).alias("news_date")
    )


def titles_per_run(articles: DataFrame) -> DataFrame:
    """Return the article count, first publication time in feed order, and recency flag per run and title.

    Deduplication precedes the recency check, so a stale first article masks a recent duplicate in the same run.
    """
    return (
        articles.groupBy("run_at", "title")
        .agg(
            F.count("*").alias("articles"),
            F.min_by("published", F.struct(*FEED_ORDER)).alias("published"),
        )
        .withColumn("is_recent", is_recent(F.col("published"), F.col("run_at")))
    )


def first_recent_titles(articles: DataFrame) -> DataFrame:
    """Return one row per title, from the earliest run in which it was recent. Handles any number of runs at once."""
    recent_titles = (
        titles_per_run(articles)
        .filter("is_recent")
        .select("title", "run_at", "published")
    )
    return keep_first(recent_titles, ["title"], ["run_at"])


def run_funnel(responses: DataFrame, articles: DataFrame) -> DataFrame:
    """Count each run's responses and the articles and titles remaining after each stage of the news job."""
    # Even a recurring title has only one row per run, which bounds the size of this window's partitions.
    first_recent_run = F.min(F.when(F.col("is_recent"), F.col("run_at"))).over(
        Window.partitionBy("title")
    )
    stages = {
        "articles": F.sum("articles"),
        "distinct_titles": F.count("*"),
        "recent_titles": F.count_if("is_recent"),
        "added_titles": F.count_if(F.col("run_at") == F.col("first_recent_run")),
    }
    stage_counts = (
        titles_per_run(articles)
        .withColumn("first_recent_run", first_recent_run)
        .groupBy("run_at")
        .agg(*[count.alias(name) for name, count in stages.items()])
    )
    return (
        responses.groupBy("run_at")
        .agg(F.count_distinct("response_id").alias("responses"))
        .join(stage_counts, "run_at", "left")
        .fillna(0, list(stages))
        .withColumn(
            "stored_titles",
            F.sum("added_titles").over(so_far(market_date_window("run_at"))),
        )
    )


def same_day_news(headlines: DataFrame, listings: DataFrame) -> DataFrame:
    """Return articles requested for a listed symbol that were published and received on the same UTC date."""
    news_date = utc_day(F.col("published"))
    return (
        headlines.filter(news_date == utc_day(F.col("received_at")))
        .withColumn("symbol", symbol_of(F.col("ticker")))
        .join(listings, "symbol", "left_semi")
        .select(
            "article_id", "symbol", news_date.alias("news_date"), "published", "title"
        )
        .fillna("", ["title"])
        .distinct()
    )


def feed_overlaps(headlines: DataFrame, feeds: Sequence[int]) -> DataFrame:
    """Count the titles shared by each pair of `feeds` and how often each feed delivered them first."""
    arrivals = (
        headlines.filter(F.col("title") != "")
        .groupBy("title")
        .agg(*[_first_arrival(feed).alias(f"feed_{feed}") for feed in feeds])
    )
    pairs = arrivals.agg(
        F.array(*[_pair_summary(*pair) for pair in combinations(feeds, 2)]).alias(
            "pairs"
        )
    )
    return pairs.select(F.inline("pairs"))


def _first_arrival(feed: int) -> Column:
    return F.min(F.when(F.col("provider_rank") == feed, F.unix_micros("received_at")))


def _pair_summary(feed_a: int, feed_b: int) -> Column:
    time_a = F.col(f"feed_{feed_a}")
    time_b = F.col(f"feed_{feed_b}")
    lead_micros = time_b - time_a
    return F.struct(
        F.lit(feed_a).alias("feed_a"),
        F.lit(feed_b).alias("feed_b"),
        F.count(time_a).alias("titles_a"),
        F.count(time_b).alias("titles_b"),
        F.count(lead_micros).alias("shared_titles"),
        F.count_if(lead_micros > 0).alias("a_first"),
        F.count_if(lead_micros < 0).alias("b_first"),
        F.avg(lead_micros / 1e6).alias("mean_lead_seconds"),
    )
