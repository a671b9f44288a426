"""Parse landed responses from the three news feeds into a single article table."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeloom.functions.barriers import evaluated_once
from tapeloom.functions.text import null_to_empty
from tapeloom.functions.times import from_epoch_seconds, parse_instant, utc_day
from tapeloom.sources.payloads import (
    JSON_TEXT_TYPE,
    document,
    failure_reason,
    is_text,
    parse_payload,
)


@dataclass(frozen=True)
class FeedSpec:
    """The JSON fields that hold a feed's articles, titles and publication times.

    If `list_field` is None, the payload is a top-level array. If `time_format` is None, times are epoch seconds.
    """

    rank: int
    list_field: str | None
    title_field: str
    time_field: str
    time_format: str | None

    @property
    def shape(self) -> str:
        """The payload schema as a DDL string."""
        time_type = JSON_TEXT_TYPE if self.time_format else "bigint"
        array_type = f"array<struct<{self.title_field}: {JSON_TEXT_TYPE}, {self.time_field}: {time_type}>>"
        return (
            f"struct<{self.list_field}: {array_type}>"
            if self.list_field
            else array_type
        )

    def content(self, body: Column) -> Column:
        """Return a struct of a `readable` flag and `articles` as (title, published), or null if `body` is null."""
        items = body[self.list_field] if self.list_field else body
        titles = items[self.title_field]
        text_values = (
            F.concat(titles, items[self.time_field]) if self.time_format else titles
        )
        is_readable = F.coalesce(F.forall(text_values, is_text), F.lit(True)).alias(
            "readable"
        )
        return F.when(
            body.isNotNull(),
            F.struct(is_readable, F.transform(items, self._article).alias("articles")),
        )

    def _article(self, item: Column) -> Column:
        title = null_to_empty(item[self.title_field].cast("string"))
        return F.struct(
            title.alias("title"),
            self._published(item[self.time_field]).alias("published"),
        )

    def _published(self, raw_time: Column) -> Column:
        if not self.time_format:
            return from_epoch_seconds(raw_time)
        # Reject lowercase t and z explicitly, because Spark matches the format's literals case-insensitively.
        return F.when(
            ~raw_time.cast("string").rlike("[tz]"),
            parse_instant(raw_time.cast("string"), self.time_format),
        )


# Field names and time formats for each feed, in order of precedence.
TOPIC_FEED = FeedSpec(0, "results", "title", "pubDate", "yyyy-MM-dd HH:mm:ss")
COMPANY_FEED = FeedSpec(1, None, "headline", "datetime", None)
SEARCH_FEED = FeedSpec(
    2, "articles", "title", "publishedAt", "yyyy-MM-dd'T'HH:mm:ss'Z'"
)
FEEDS = (TOPIC_FEED, COMPANY_FEED, SEARCH_FEED)

# Maximum number of articles to use per search feed request.
SEARCH_FEED_LIMIT = 50


def parse_feeds(responses: DataFrame) -> DataFrame:
    """Parse each response once with its feed's schema, returning one row of `articles` per distinct response.

    A response without articles gets a failure `reason` and keeps its payload so it can be quarantined.
    Deduplication runs after parsing, so no other payloads are shuffled.
    """
    payload = F.col("payload")
    rank = F.col("provider_rank")
    feed_specs = {f"feed_{feed.rank}": feed for feed in FEEDS}
    parsed_columns = {
        name: F.when(rank == feed.rank, parse_payload(payload, feed.shape))
        for name, feed in feed_specs.items()
    }
    feed_content = F.coalesce(
        *[feed.content(F.col(name)) for name, feed in feed_specs.items()]
    )
    is_valid = F.col("reason").isNull()
    return (
        responses.withColumns(parsed_columns)
        .withColumns(
            {
                name: document(F.col(name), payload, feed.shape)
                for name, feed in feed_specs.items()
            }
        )
        .withColumn("feed", evaluated_once(feed_content))
        .withColumn(
            "reason", failure_reason(F.col("feed.readable"), F.col("feed.articles"))
        )
        .select(
            "response_id",
            "run_at",
            "provider_rank",
            "ticker",
            "reason",
            F.when(is_valid, F.col("feed.articles")).alias("articles"),
            F.when(~is_valid, payload).alias("payload"),
        )
        .dropDuplicates(["response_id"])
    )


def explode_articles(parsed_feeds: DataFrame) -> DataFrame:
    """Explode `parsed_feeds` into one row per article, numbered from 0 within each response."""
    items = parsed_feeds.select(
        "response_id",
        "run_at",
        "provider_rank",
        F.posexplode("articles").alias("item_no", "item"),
    )
    return items.select(
        "response_id",
        "item_no",
        "run_at",
        "provider_rank",
        "item.title",
        "item.published",
    )


def limit_articles_per_response(
    parsed_feeds: DataFrame, limit: int = SEARCH_FEED_LIMIT
) -> DataFrame:
    """Return the first `limit` articles of each response, with the number of dropped articles in `cut_count`."""
    dropped_count = F.greatest(F.size("articles") - limit, F.lit(0)).cast("long")
    return (
        parsed_feeds.withColumn("cut_count", dropped_count)
        .select(
            "response_id",
            "cut_count",
            F.posexplode(F.slice("articles", 1, limit)).alias("item_no", "item"),
        )
        .select("response_id", "item_no", "item.title", "item.published", "cut_count")
    )


def get_failed_feeds(parsed_feeds: DataFrame) -> DataFrame:
    """Return the responses without articles as quarantine rows."""
    return parsed_feeds.filter(F.col("reason").isNotNull()).select(
        F.lit("news_responses").alias("source_table"),
        "response_id",
        utc_day(F.col("run_at")).alias("run_date"),
        F.col("ticker").alias("requested"),
        "reason",
        "payload",
    )
