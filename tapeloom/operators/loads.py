"""Incremental price loads: fetch planning, change detection and load reporting."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeloom.functions.numbers import sum_where
from tapeloom.functions.tickers import symbol_to_ticker
from tapeloom.functions.windows import before, so_far, symbol_date_window, whole
from tapeloom.operators.bars import BAR_KEY, BAR_VALUES
from tapeloom.session import shuffle_partitions

ACCEPTED = "accepted"


def accepted(checked_df: DataFrame) -> DataFrame:
    """Return the downloaded rows that were accepted for loading."""
    return checked_df.filter(F.col("status") == ACCEPTED)


def rejected_downloads(checked_df: DataFrame) -> DataFrame:
    """Return the distinct downloaded rows that were rejected."""
    return checked_df.filter(F.col("status") != ACCEPTED).distinct()


def last_dates(bars: DataFrame) -> DataFrame:
    """Return each symbol's latest trade date as `last_date`."""
    return bars.groupBy("symbol").agg(F.max("trade_date").alias("last_date"))


def is_append_only(new_df: DataFrame, stored_df: DataFrame) -> bool:
    """Return whether every new row is dated after all stored rows for its symbol."""
    first_dates = new_df.groupBy("symbol").agg(F.min("trade_date").alias("first_date"))
    return (
        first_dates.join(last_dates(stored_df), "symbol")
        .filter("first_date <= last_date")
        .isEmpty()
    )


def build_fetch_plan(history: DataFrame, listings: DataFrame, today: date) -> DataFrame:
    """Return the ticker and date range to download to bring each listed symbol up to date."""
    fetch_from = F.date_add("last_date", 1)
    is_up_to_date = fetch_from > F.lit(today)
    return listings.join(last_dates(history), "symbol", "left").select(
        "symbol",
        symbol_to_ticker(F.col("symbol")).alias("ticker"),
        "last_date",
        fetch_from.alias("fetch_from"),
        F.when(is_up_to_date, None).otherwise(F.lit(today)).alias("fetch_to"),
        _fetch_status(F.col("last_date"), F.lit(today)).alias("status"),
    )


def extend_series(stored_df: DataFrame, downloaded_df: DataFrame) -> DataFrame:
    """Append the downloaded bars dated after their symbol's last stored bar, flagging them as `is_new`.

    The result is already partitioned and sorted for the indicator windows, so they need no additional shuffle.
    """
    is_new = F.col("is_new")
    trade_date = F.col("trade_date")
    merged_df = stored_df.withColumn("is_new", F.lit(False)).unionByName(
        downloaded_df.withColumn("is_new", F.lit(True)), allowMissingColumns=True
    )
    # Rows grow tenfold once features are added, so fix the partition count to stop AQE coalescing by size.
    return (
        merged_df.repartition(shuffle_partitions(merged_df.sparkSession), "symbol")
        .withColumn(
            "_held",
            F.max(F.when(~is_new, trade_date)).over(whole(symbol_date_window())),
        )
        .filter(~is_new | F.col("_held").isNull() | (trade_date > F.col("_held")))
        .drop("_held")
    )


def assign_status_by_run(checked_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Deduplicate the checked downloads and assign statuses as if the runs had been loaded sequentially.

    An accepted row becomes 'late' if its date is at or before the symbol's high-water mark for that run, and
    'superseded' if a later row in the same run has the same date. The high-water mark is the latest date
    stored or accepted in an earlier run, so a single window handles any number of runs.
    """
    run_key = ["symbol", "run_date"]
    run_bar_key = ["symbol", "run_date", "trade_date"]
    latest_row_ids = (
        accepted(checked_df)
        .groupBy(*run_bar_key)
        .agg(F.max("row_id").alias("_last_row"))
    )
    earlier_runs = before(symbol_date_window("run_date"))
    watermarks = (
        latest_row_ids.groupBy(*run_key)
        .agg(F.max("trade_date").alias("newest"))
        .join(last_dates(stored_df), "symbol", "left")
        .select(
            *run_key,
            F.greatest("last_date", F.max("newest").over(earlier_runs)).alias("_held")
        )
    )
    status = (
        F.when(F.col("status") != ACCEPTED, F.col("status"))
        .when(F.col("trade_date") <= F.col("_held"), "late")
        .when(F.col("row_id") < F.col("_last_row"), "superseded")
        .otherwise(ACCEPTED)
    )
    status_df = (
        checked_df.distinct()
        .join(latest_row_ids.join(watermarks, run_key), run_bar_key, "left")
        .withColumn("status", status)
    )
    return status_df.select(*checked_df.columns)


def bar_changes(stored_df: DataFrame, downloaded_df: DataFrame) -> DataFrame:
    """Label each downloaded bar with its upsert `outcome`: 'inserted', 'updated' or 'unchanged'."""
    stored_values = stored_df.select(*BAR_KEY, F.struct(*BAR_VALUES).alias("_held"))
    outcome = (
        F.when(F.col("_held").isNull(), "inserted")
        .when(F.col("_held").eqNullSafe(F.struct(*BAR_VALUES)), "unchanged")
        .otherwise("updated")
    )
    return downloaded_df.join(stored_values, BAR_KEY, "left").select(
        *downloaded_df.columns, outcome.alias("outcome")
    )


def upsert_series(stored_df: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert `changes` and return the affected symbols' bars, flagged `is_stale` from each symbol's first change on."""
    unchanged_df = (
        stored_df.select(*changes.columns)
        .join(changes, "symbol", "left_semi")
        .join(changes, BAR_KEY, "left_anti")
    )
    merged_df = unchanged_df.withColumn("is_stale", F.lit(False)).unionByName(
        changes.withColumn("is_stale", F.lit(True))
    )
    return merged_df.withColumn(
        "is_stale", F.bool_or("is_stale").over(so_far(symbol_date_window()))
    )


def summarize_load(
    history: DataFrame, checked_df: DataFrame, listings: DataFrame
) -> DataFrame:
    """Summarize a load with stored, fetched, rejected, stale and added counts for each listed symbol."""
    stored_stats = history.groupBy("symbol").agg(
        F.count_distinct("trade_date").alias("stored_bars"),
        F.max("trade_date").alias("last_stored"),
    )
    # Pre-aggregate each symbol to one row per accepted date and one for all rejects, to keep the join small.
    accepted_date = F.when(F.col("status") == ACCEPTED, F.col("trade_date"))
    daily_counts = checked_df.groupBy("symbol", accepted_date.alias("day")).agg(
        F.count_distinct("row_id").alias("rows")
    )
    row_count = F.col("rows")
    is_stale = F.col("day") <= F.col("last_stored")
    return (
        listings.join(stored_stats, "symbol", "left")
        .join(daily_counts, "symbol", "left")
        .groupBy(
            "symbol",
            F.coalesce("stored_bars", F.lit(0)).alias("stored_bars"),
            "last_stored",
        )
        .agg(
            F.coalesce(F.sum(row_count), F.lit(0)).alias("fetched_rows"),
            sum_where(F.col("day").isNull(), row_count).alias("rejected_rows"),
            sum_where(is_stale, row_count).alias("stale_rows"),
            (F.count("day") - F.count_if(is_stale)).alias("added_bars"),
            F.greatest("last_stored", F.max("day")).alias("last_date"),
        )
    )


def build_run_log(
    features: DataFrame, listings: DataFrame, run_dates: Sequence[date]
) -> DataFrame:
    """Return the fetch status, number of bars added and latest stored signal for each run and listed symbol.

    Each row of `features` records the run that loaded it, so the log can be rebuilt even after interrupted runs.
    """
    signal = F.struct(
        F.col("trade_date").alias("last_date"), "close_price", "rsi", "label"
    )
    run_stats = features.groupBy("symbol", "run_date").agg(
        F.count("*").alias("added_bars"), F.max(signal).alias("newest")
    )
    run_spine = listings.select(
        "symbol",
        F.explode(F.lit(list(run_dates)).cast("array<date>")).alias("run_date"),
    )
    timeline = run_spine.withColumn("is_slot", F.lit(True)).join(
        run_stats, ["symbol", "run_date"], "full"
    )
    latest_signals = {
        name: F.last("newest", ignorenulls=True).over(
            frame(symbol_date_window("run_date"))
        )
        for name, frame in (("earlier", before), ("newest", so_far))
    }
    return (
        timeline.withColumns(latest_signals)
        .filter("is_slot")
        .select(
            "run_date",
            "symbol",
            F.date_add("earlier.last_date", 1).alias("fetch_from"),
            _fetch_status(F.col("earlier.last_date"), F.col("run_date")).alias(
                "status"
            ),
            F.coalesce("added_bars", F.lit(0)).alias("added_bars"),
            "newest.*",
        )
    )


def _fetch_status(last_date: Column, today: Column) -> Column:
    return (
        F.when(last_date.isNull(), "no_history")
        .when(last_date >= today, "up_to_date")
        .otherwise("due")
    )
