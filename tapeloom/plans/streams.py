"""Run the streaming jobs over a folder of archived inputs, writing to a new store until all data is processed.

For jobs that depend on arrival order, the archive is replayed in several `deliveries`, with a restart from
the checkpoint between them. The other jobs stream the input files in place.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tapeloom.jobs.news import NEWS_COLUMNS
from tapeloom.plans.common import open_store
from tapeloom.sources.inputs import InputTables
from tapeloom.streaming import news
from tapeloom.streaming.backlog import summarize_backlog
from tapeloom.streaming.catalog import StreamCatalog
from tapeloom.streaming.replay import NUM_DELIVERIES, replay
from tapeloom.streaming.store import HELD_ROWS, StreamStore

StreamStarter = Callable[[StreamCatalog], StreamingQuery]


def stream_bar_features(
    spark: SparkSession, data_dir: str, deliveries: int = NUM_DELIVERIES
) -> DataFrame:
    """Incrementally update the full feature table as daily downloads arrive. Late bars are ignored."""
    store = _replay_deliveries(
        StreamCatalog.bar_features,
        InputTables(spark, data_dir),
        ["vendor_bars"],
        deliveries,
    )
    return store.bar_features().read().drop("run_date")


def stream_latest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest bar per symbol as downloads and corrections arrive in any order."""
    return (
        _run_on_inputs(StreamCatalog.latest_bars, InputTables(spark, data_dir))
        .latest_bars()
        .read()
    )


def stream_rsi_alerts(
    spark: SparkSession, data_dir: str, deliveries: int = NUM_DELIVERIES
) -> DataFrame:
    """Emit an alert whenever an incoming bar changes a symbol's RSI label."""
    return (
        _replay_deliveries(
            StreamCatalog.rsi_alerts,
            InputTables(spark, data_dir),
            ["bar_history"],
            deliveries,
        )
        .rsi_alerts()
        .read()
    )


def stream_strike_pcr(
    spark: SparkSession, data_dir: str, deliveries: int = NUM_DELIVERIES
) -> DataFrame:
    """Incrementally update the per-strike put/call history and its signals as option chain responses arrive."""
    store = _replay_deliveries(
        StreamCatalog.strike_pcr,
        InputTables(spark, data_dir),
        ["option_chains"],
        deliveries,
    )
    return store.strike_pcr().read().drop("origin")


def stream_running_pcr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each symbol's daily put/call totals and ratio as option rows arrive in any order."""
    return (
        _run_on_inputs(StreamCatalog.running_pcr, InputTables(spark, data_dir))
        .running_pcr()
        .read()
    )


def stream_backlog(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Summarize pending rows for unlisted symbols. A given store is only read, so its streams may be running."""
    inputs = InputTables(spark, data_dir)
    store = open_store(spark, store_dir)
    if not store_dir:
        for query in [
            getattr(StreamCatalog(inputs, inputs, store), stream_name)()
            for stream_name in HELD_ROWS
        ]:
            query.awaitTermination()
    return summarize_backlog(store)


def stream_news_sentiment(
    spark: SparkSession, data_dir: str, deliveries: int = NUM_DELIVERIES
) -> DataFrame:
    """Incrementally update the headline sentiment history as feed responses arrive."""
    store = _replay_deliveries(
        StreamCatalog.news_sentiment,
        InputTables(spark, data_dir),
        ["news_responses"],
        deliveries,
    )
    return store.news_sentiment().read().select(*NEWS_COLUMNS)


def stream_hourly_sentiment(
    spark: SparkSession, data_dir: str, deliveries: int = NUM_DELIVERIES
) -> DataFrame:
    """Aggregate headline counts and mean sentiment by feed and publication hour."""
    store = _replay_deliveries(
        StreamCatalog.hourly_sentiment,
        InputTables(spark, data_dir),
        ["headlines"],
        deliveries,
    )
    return store.hourly_sentiment().read().drop("batch_id")


def stream_news_sessions(
    spark: SparkSession, data_dir: str, deliveries: int = NUM_DELIVERIES
) -> DataFrame:
    """Group each ticker's headlines into sessions separated by inactivity gaps."""
    return news.publish_sessions(
        _replay_deliveries(
            StreamCatalog.news_sessions,
            InputTables(spark, data_dir),
            ["headlines"],
            deliveries,
        )
    )


def stream_news_bar_join(
    spark: SparkSession, data_dir: str, deliveries: int = NUM_DELIVERIES
) -> DataFrame:
    """Join company headlines to the same day's price bar once its download arrives."""
    store = _replay_deliveries(
        StreamCatalog.news_bar_join,
        InputTables(spark, data_dir),
        ["headlines", "vendor_bars"],
        deliveries,
    )
    return news.read_news_bar_matches(store)


def _replay_deliveries(
    start: StreamStarter, archive: InputTables, names: list[str], deliveries: int
) -> StreamStore:
    store = open_store(archive.spark)
    for landing in replay(archive, names, deliveries):
        start(StreamCatalog(landing, archive, store)).awaitTermination()
    return store


def _run_on_inputs(start: StreamStarter, inputs: InputTables) -> StreamStore:
    store = open_store(inputs.spark)
    start(StreamCatalog(inputs, inputs, store)).awaitTermination()
    return store
