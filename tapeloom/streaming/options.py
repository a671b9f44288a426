"""Streaming jobs for option chains and staged option legs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapeloom.functions.signals import pcr_level
from tapeloom.jobs.options import add_strike_snapshots
from tapeloom.operators.legs import filter_optionable, optionable_symbols
from tapeloom.operators.pcr import daily_ratios
from tapeloom.streaming.backlog import start_with_backlog
from tapeloom.streaming.store import StreamStore


def start_strike_pcr(
    responses: DataFrame, listings: DataFrame, store: StreamStore
) -> StreamingQuery:
    """Extend the per-strike history by running the daily job on each batch. Complete runs must arrive in date order."""

    def load_batch(batch_df: DataFrame) -> None:
        add_strike_snapshots(batch_df, listings, store, stage=False)

    # Cached payloads are many times larger than their files and would evict the parsed chains from memory.
    return start_with_backlog(
        "strike_pcr",
        responses,
        optionable_symbols(listings),
        store,
        load_batch,
        cache=False,
    )


def start_running_pcr(
    legs: DataFrame, listings: DataFrame, store: StreamStore
) -> StreamingQuery:
    """Maintain each symbol's daily totals. Late rows are never dropped, so state is retained for every symbol and day."""

    def load_batch(batch_df: DataFrame) -> None:
        store.running_pcr().upsert(filter_optionable(batch_df, listings))

    daily_totals = daily_ratios(legs, None).withColumn(
        "pcr_flag", pcr_level(F.col("pcr_ratio"))
    )
    return start_with_backlog(
        "running_pcr", daily_totals, optionable_symbols(listings), store, load_batch
    )
