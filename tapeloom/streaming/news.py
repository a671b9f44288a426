"""Streaming jobs for feed responses and live headlines. Headlines must arrive in the order they were received."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapeloom.functions.numbers import price_return
from tapeloom.functions.times import (
    SECONDS_PER_HOUR,
    day_start,
    is_recent,
    parse_date,
    utc_day,
)
from tapeloom.functions.tones import tone_counts
from tapeloom.jobs.news import append_new_titles
from tapeloom.operators.sentiment import SentimentModel, with_sentiment
from tapeloom.streaming.copies import once_each
from tapeloom.streaming.store import SESSIONS_SCHEMA, StreamStore
from tapeloom.workspace import alongside, cached

# An article is accepted until the end of the day after publication, so it is always less than 48 hours late.
ARTICLE_LATENESS = "49 hours"

# Rows from one run may still be arriving when those from the next run begin to arrive.
RUN_LATENESS = "2 days"

MATCHES_SCHEMA = "article_id bigint, row_id bigint, ticker string, trade_date date, published timestamp, day_move double"


def start_news_sentiment(
    responses: DataFrame, model: SentimentModel, store: StreamStore
) -> StreamingQuery:
    """Append scored titles to the sentiment history. Complete runs must arrive in order.

    Titles are deduplicated against the table through its index, since streaming state would have to either evict them
    or grow unbounded. Each batch is indexed while the next one is loaded.
    """

    def load_batch(batch_df: DataFrame) -> None:
        with alongside(store.spark, store.news_index().next_filters()):
            append_new_titles(batch_df, model, store)

    return store.each_batch("news_sentiment", responses, load_batch)


def deduplicate_recent_articles(headlines: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate articles that were recent when received. The watermark on `published` drops none of them as late."""
    recent_headlines = headlines.filter(
        is_recent(F.col("published"), F.col("received_at"))
    )
    return once_each(
        recent_headlines.select("article_id", "published", *columns),
        "article_id",
        "published",
        ARTICLE_LATENESS,
    )


def start_hourly_sentiment(
    headlines: DataFrame, model: SentimentModel, store: StreamStore
) -> StreamingQuery:
    """Maintain headline counts and mean sentiment per feed and hour, updating open hours as articles arrive.

    Each batch is scored as a static DataFrame, so any model is supported, and then merged into the stored aggregates.
    Each hourly row records the ID of the last batch applied to it, which makes retries idempotent.
    """
    table = store.hourly_sentiment()
    count_columns = ["headline_count", "negative_count", "positive_count"]
    weighted_mean = F.sum(F.col("mean_sentiment") * F.col("headline_count")) / F.sum(
        "headline_count"
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df), cached(
            _aggregate_hourly_sentiment(with_sentiment(batch_df, model))
        ) as hourly_df:
            existing_df = table.around(hourly_df).join(
                hourly_df, table.keys, "left_semi"
            )
            table.upsert(
                hourly_df.unionByName(existing_df, allowMissingColumns=True)
                .groupBy(*table.keys)
                .agg(
                    *[F.sum(name).alias(name) for name in count_columns],
                    weighted_mean.alias("mean_sentiment"),
                    F.max("batch_id").eqNullSafe(batch_id).alias("is_repeat"),
                )
                .filter(~F.col("is_repeat"))
                .withColumn("batch_id", F.lit(batch_id))
            )

    return store.each_numbered_batch(
        "hourly_sentiment",
        deduplicate_recent_articles(headlines, "provider_rank", "title"),
        upsert_batch,
    )


def _aggregate_hourly_sentiment(scored_df: DataFrame) -> DataFrame:
    hour_start = F.timestamp_seconds(
        F.floor(F.unix_seconds("published") / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )
    return scored_df.groupBy("provider_rank", hour_start.alias("hour_start")).agg(
        F.count("*").alias("headline_count"),
        *tone_counts("Negative", "Positive"),
        F.avg("sentiment").alias("mean_sentiment"),
    )


def start_news_sessions(
    headlines: DataFrame, store: StreamStore, gap_duration: str = "2 hours"
) -> StreamingQuery:
    """Append each ticker's headline session windows once late articles can no longer extend or merge them."""
    sessions = (
        deduplicate_recent_articles(
            headlines.filter(F.col("ticker").isNotNull()), "ticker", "provider_rank"
        )
        .groupBy("ticker", F.session_window("published", gap_duration))
        .agg(
            F.min("published"),
            F.max("published"),
            F.count("*"),
            F.bit_or(F.expr("shiftleft(1L, provider_rank)")),
        )
    )
    return store.append_to(
        "news_sessions", _format_session_rows(sessions.drop("session_window"))
    )


def publish_sessions(store: StreamStore) -> DataFrame:
    """Write the open sessions from the state store to their own table, and return all sessions."""
    state_df = store.spark.read.format("statestore").load(
        store.checkpoint("news_sessions")
    )
    open_sessions = store.open_sessions().replace(
        _format_session_rows(state_df.select("value.*").drop("session_window"))
    )
    return store.appended("news_sessions", SESSIONS_SCHEMA).union(open_sessions)


def poll_and_publish_sessions(
    query: StreamingQuery, store: StreamStore, poll_seconds: float = 5
) -> None:
    """Poll `query` and publish the open sessions whenever a new batch has completed, and again on termination."""
    last_batch_id = None
    while not query.awaitTermination(poll_seconds):
        if (
            query.lastProgress
            and query.lastProgress.stateOperators
            and query.lastProgress.batchId != last_batch_id
        ):
            last_batch_id = query.lastProgress.batchId
            publish_sessions(store)
    publish_sessions(store)


def _format_session_rows(aggregates: DataFrame) -> DataFrame:
    renamed_df = aggregates.toDF(
        "ticker", "first_published", "last_published", "headline_count", "feeds"
    )
    return renamed_df.withColumn("feed_count", F.bit_count("feeds").cast("long")).drop(
        "feeds"
    )


def start_news_bar_join(
    headlines: DataFrame, downloads: DataFrame, store: StreamStore, num_salts: int = 4
) -> StreamingQuery:
    """Join each company headline to its same-day bar and append the match, regardless of which arrives first.

    The join key is salted to spread a ticker's daily articles over `num_salts` tasks, with the bar replicated to each.
    """
    articles = deduplicate_recent_articles(
        headlines.filter(F.col("ticker").isNotNull()), "ticker"
    ).withColumns(
        {
            "trade_date": utc_day(F.col("published")),
            "salt": F.pmod(F.hash("article_id"), F.lit(num_salts)),
        }
    )
    bars = (
        downloads.filter(parse_date(F.col("date_text")) == F.col("run_date"))
        .select(
            "row_id",
            "ticker",
            F.col("run_date").alias("trade_date"),
            day_start(F.col("run_date")).alias("day_start"),
            price_return(F.col("open_price"), F.col("close_price")).alias("day_move"),
        )
        .transform(once_each, "row_id", "day_start", RUN_LATENESS)
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1))))
    )
    # Equal dates already imply this, but Spark needs a range condition on the watermarked columns to evict join state.
    same_day = F.col("published").between(
        F.col("day_start"), F.col("day_start") + F.expr("INTERVAL 24 HOURS")
    )
    matches = articles.join(bars, ["ticker", "trade_date", "salt"]).filter(same_day)
    columns = ["article_id", "row_id", "ticker", "trade_date", "published", "day_move"]
    return store.append_to("news_bar_matches", matches.select(*columns))


def read_news_bar_matches(store: StreamStore) -> DataFrame:
    """Read all headline-to-bar matches written so far."""
    return store.appended("news_bar_matches", MATCHES_SCHEMA)
