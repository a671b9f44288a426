"""A backlog of streamed rows for unlisted symbols, replayed once those symbols are listed.

A stream never rereads a file, so unlike a batch job it must persist the rows itself. On startup it reads the symbol
list and replays newly eligible backlog rows before processing new data. While the list is unchanged, the backlog is
written to but not read.
"""

from collections.abc import Callable
from contextlib import nullcontext
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapeloom.jobs.ledger import StateRecord, compute_data_version
from tapeloom.operators.skew import balanced_join
from tapeloom.sources.table import Table
from tapeloom.streaming.store import HELD_ROWS, StreamStore
from tapeloom.workspace import cached

BatchLoader = Callable[[DataFrame], object]


def start_with_backlog(
    name: str,
    stream_df: DataFrame,
    listings: DataFrame,
    store: StreamStore,
    load_batch: BatchLoader,
    cache: bool = True,
) -> StreamingQuery:
    """Start the stream `name`, passing each batch to `load_batch` and backlogging rows for symbols not in `listings`.

    `load_batch` must skip unlisted symbols and be idempotent, so that an interruption at any point loses no data.
    With `cache=False`, a batch is reread on each use, which suits large rows read directly from files.
    """
    backlog = store.held_rows(name)
    symbols = listings.select("symbol")
    if backlog.exists():
        _load_eligible_backlog(backlog, symbols, load_batch)

    def process_batch(batch_df: DataFrame) -> None:
        with cached(batch_df) if cache else nullcontext():
            unlisted_df = balanced_join(
                batch_df.dropna(subset=backlog.keys),
                symbols,
                ["symbol"],
                backlog.keys[-1],
                "left_anti",
            )
            backlog.upsert(
                unlisted_df.withColumn("replayed", F.lit(False)).hint("rebalance")
            )
            load_batch(batch_df)

    return store.each_batch(name, stream_df, process_batch)


def summarize_backlog(store: StreamStore) -> DataFrame:
    """Return the count and range of days pending replay for each `stream` and unlisted symbol."""

    def get_pending_days(name: str) -> DataFrame:
        pending_df = store.held_rows(name).read().filter(~F.col("replayed"))
        day = F.col("trade_date" if "trade_date" in pending_df.columns else "run_date")
        return pending_df.select(
            F.lit(name).alias("stream"), "symbol", day.alias("day")
        )

    return (
        reduce(DataFrame.union, map(get_pending_days, HELD_ROWS))
        .groupBy("stream", "symbol")
        .agg(
            F.count_distinct("day").alias("waiting_days"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
        )
    )


def _load_eligible_backlog(
    backlog: Table, symbols: DataFrame, load_batch: BatchLoader
) -> None:
    """Replay pending rows for `symbols`, keeping only their keys in the backlog. The list version is saved last."""
    state_record = StateRecord(backlog, "list")
    current_state = {"version": compute_data_version(symbols)}
    if state_record.read() == current_state:
        return
    pending_df = backlog.read().filter(~F.col("replayed")).drop("replayed")
    with cached(
        balanced_join(pending_df, symbols, ["symbol"], backlog.keys[-1], "left_semi")
    ) as eligible_df:
        if not eligible_df.isEmpty():
            load_batch(eligible_df)
            backlog.upsert(
                eligible_df.select(*backlog.keys, F.lit(True).alias("replayed"))
                .distinct()
                .to(backlog.schema)
            )
    state_record.write(current_state)
