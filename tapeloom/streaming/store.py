"""Tables, checkpoints and sinks for streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tapeloom.jobs.store import BARS_SCHEMA, Store
from tapeloom.operators.legs import SYMBOL_DAY
from tapeloom.session import partition_defaults, using_defaults
from tapeloom.sources.folders import is_local
from tapeloom.sources.inputs import SCHEMAS
from tapeloom.sources.table import Table

SESSIONS_SCHEMA = """
    ticker string, first_published timestamp, last_published timestamp, headline_count bigint, feed_count bigint"""
LATEST_BARS_SCHEMA = f"{BARS_SCHEMA}, run_date date, row_id bigint"
RUNNING_TOTALS_SCHEMA = """
    symbol string, trade_date date, leg_count bigint, put_contracts bigint, call_contracts bigint,
    pcr_ratio double, pcr_flag string"""

# Backlog table schema and key columns for each stream that filters by a symbol list and buffers unlisted symbols.
HELD_ROWS = {
    "bar_features": (
        f"symbol string, {SCHEMAS['vendor_bars']}",
        ["symbol", "run_date", "row_id"],
    ),
    "latest_bars": (LATEST_BARS_SCHEMA, ["symbol"]),
    "strike_pcr": (SCHEMAS["option_chains"], ["symbol", "run_date", "response_id"]),
    "running_pcr": (RUNNING_TOTALS_SCHEMA, SYMBOL_DAY),
}

STREAM_DEFAULTS = {
    # State grows with the size of the market, so store it off-heap and use changelog checkpointing.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Merge sessions locally so that a hot ticker shuffles sessions instead of individual articles.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# An availableNow run also writes its open sessions, so it needs no empty micro-batch to advance the watermark.
CATCH_UP_DEFAULTS = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}

# On a local disk, the default manager spawns several processes for each checkpoint file that it renames.
LOCAL_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass(frozen=True)
class StreamStore(Store):
    """A store for streaming output. With a trigger `interval` such as '1 minute', queries run until stopped."""

    interval: str | None = None

    def latest_bars(self) -> Table:
        """Return the table with the latest bar for each symbol."""
        return self._table("latest_bars", LATEST_BARS_SCHEMA, ["symbol"])

    def rsi_alerts(self) -> Table:
        """Return the table of bars on which a symbol's RSI label changed."""
        schema = "symbol string, trade_date date, close_price double, rsi double, previous_label string, label string"
        return self._table("rsi_alerts", schema, SYMBOL_DAY)

    def rsi_memory(self) -> Table:
        """Return the table with each symbol's last streamed bar and the state needed to resume its RSI."""
        schema = (
            "symbol string, trade_date date, close_price double, memory array<double>"
        )
        return self._table("rsi_memory", schema, ["symbol"])

    def running_pcr(self) -> Table:
        """Return the table of put and call totals per symbol and day."""
        return self._table("running_pcr", RUNNING_TOTALS_SCHEMA, SYMBOL_DAY)

    def held_rows(self, name: str) -> Table:
        """Return the backlog table of rows that stream `name` received for unlisted symbols, with a `replayed` flag."""
        schema, keys = HELD_ROWS[name]
        return self._table(f"backlog/{name}", f"{schema}, replayed boolean", keys)

    def hourly_sentiment(self) -> Table:
        """Return the table of headline counts, mean sentiment and last batch ID per feed and publication hour."""
        schema = """
            provider_rank int, hour_start timestamp, headline_count bigint, negative_count bigint,
            positive_count bigint, mean_sentiment double, batch_id bigint"""
        return self._table("hourly_sentiment", schema, ["provider_rank", "hour_start"])

    def open_sessions(self) -> Table:
        """Return the table of headline session windows that were still open when last written."""
        return self._table(
            "open_news_sessions", SESSIONS_SCHEMA, ["ticker", "first_published"]
        )

    def checkpoint(self, name: str) -> str:
        """Return the checkpoint location for stream `name`."""
        return f"{self.folder}/checkpoints/{name}"

    def each_batch(
        self, name: str, df: DataFrame, batch_fn: Callable[[DataFrame], object]
    ) -> StreamingQuery:
        """Call `batch_fn` on the new or updated rows of each micro-batch. `batch_fn` must be idempotent."""
        return self.each_numbered_batch(
            name, df, lambda batch_df, _batch_id: batch_fn(batch_df)
        )

    def each_numbered_batch(
        self, name: str, df: DataFrame, batch_fn: Callable[..., object]
    ) -> StreamingQuery:
        """Like `each_batch`, but also pass `batch_fn` the batch ID, which is stable across retries."""
        return self._start(
            name, df.writeStream.outputMode("update").foreachBatch(batch_fn)
        )

    def append_to(self, name: str, df: DataFrame) -> StreamingQuery:
        """Append finalized rows to the Parquet directory `name`. Spark's file sink commits each batch exactly once."""
        return self._start(
            name,
            df.writeStream.format("parquet").option("path", f"{self.folder}/{name}"),
        )

    def appended(self, name: str, schema: str) -> DataFrame:
        """Read the committed rows from the Parquet directory `name`."""
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}")

    def _start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        disk_conf = LOCAL_DISK_DEFAULTS if is_local(self.spark, self.folder) else {}
        catch_up_conf = {} if self.interval else CATCH_UP_DEFAULTS
        with using_defaults(
            self.spark,
            STREAM_DEFAULTS
            | disk_conf
            | catch_up_conf
            | partition_defaults(self.spark),
        ):
            return (
                writer.trigger(**trigger)
                .option("checkpointLocation", self.checkpoint(name))
                .start()
            )
