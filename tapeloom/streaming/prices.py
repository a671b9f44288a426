"""Streaming jobs for price downloads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapeloom.functions.tickers import symbol_of
from tapeloom.jobs.prices import (
    backfill_new_symbols,
    append_features,
    bootstrap_features,
    load_series_tails,
)
from tapeloom.operators.bars import BAR_COLUMNS
from tapeloom.operators.loads import accepted, assign_status_by_run
from tapeloom.operators.merge import keep_last
from tapeloom.sources.vendor_bars import UNKNOWN_TICKER, validate_downloads
from tapeloom.streaming.backlog import start_with_backlog
from tapeloom.streaming.store import StreamStore
from tapeloom.workspace import cached


def start_bar_features(
    downloads: DataFrame, history: DataFrame, listings: DataFrame, store: StreamStore
) -> StreamingQuery:
    """Append to the feature table as complete runs arrive in date order. Late bars are rejected, including revisions.

    Each row's status is recorded before its bar is written. A retried batch then treats its bars as late and adds
    nothing, preserving the original statuses. Only rows with an unknown ticker are revalidated, once it is listed.
    """

    def load_batch(batch_df: DataFrame) -> None:
        table_exists = store.bar_features().exists()
        if table_exists:
            backfill_new_symbols(history, store)
        validated_df = validate_downloads(batch_df.drop("symbol"), listings)
        with cached(
            assign_status_by_run(
                validated_df, load_series_tails(store) if table_exists else history
            )
        ) as status_df:
            finalized_df = (
                store.download_verdicts()
                .around(status_df)
                .filter(F.col("status") != UNKNOWN_TICKER)
            )
            store.download_verdicts().upsert(
                status_df.join(finalized_df, "row_id", "left_anti")
            )
            bars = accepted(status_df).select(*BAR_COLUMNS, "run_date")
            if table_exists:
                append_features(bars, store)
            else:
                bootstrap_features(history, bars, store)

    with_symbol_df = downloads.withColumn("symbol", symbol_of(F.col("ticker")))
    return start_with_backlog(
        "bar_features", with_symbol_df, listings, store, load_batch
    )


def start_latest_bars(
    downloads: DataFrame, listings: DataFrame, store: StreamStore
) -> StreamingQuery:
    """Maintain each symbol's latest bar, regardless of arrival order. The state is one row per symbol."""

    def load_batch(batch_df: DataFrame) -> None:
        store.latest_bars().upsert(batch_df.join(listings, "symbol", "left_semi"))

    bars = accepted(validate_downloads(downloads, None)).drop("status")
    latest_bars = keep_last(bars, ["symbol"], ["trade_date", "run_date", "row_id"])
    return start_with_backlog("latest_bars", latest_bars, listings, store, load_batch)
