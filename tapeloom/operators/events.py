"""Indicator events per symbol: crossovers, signal episodes, round trips and the latest-signal screen."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeloom.functions.numbers import PRICE_TOLERANCE, price_return
from tapeloom.functions.windows import before, symbol_date_window
from tapeloom.operators.bars import (
    BAR_KEY,
    select_closes,
    filter_positive_close,
    ranges,
)
from tapeloom.operators.indicators import with_bollinger_bands, with_rsi_signals
from tapeloom.operators.merge import keep_last
from tapeloom.operators.recurrences import Ema, Macd, Sar
from tapeloom.operators.scan import scan
from tapeloom.session import shuffle_partitions


def filter_trade_signals(df: DataFrame) -> DataFrame:
    """Return the rows labelled BUY or SELL."""
    return df.filter(F.col("label") != "HOLD")


def latest_signals(features: DataFrame, as_of: date) -> DataFrame:
    """Return symbols whose latest bar on or before `as_of` is overbought or oversold, with their trend indicators."""
    output_columns = [
        "close_price",
        "rsi",
        "label",
        "adx",
        "macd_hist",
        "atr",
        "sar_diff",
    ]
    history = features.filter(F.col("trade_date") <= F.lit(as_of)).select(
        *BAR_KEY, *output_columns
    )
    latest_bars = keep_last(history, ["symbol"], ["trade_date"])
    return filter_trade_signals(latest_bars).select(
        *BAR_KEY,
        F.datediff(F.lit(as_of), "trade_date").alias("age_days"),
        *output_columns,
    )


def detect_crossovers(bars: DataFrame) -> DataFrame:
    """Find bars where MACD crosses its signal line, or the close crosses its EMA, SAR or a Bollinger band."""
    close = F.col("close_price")
    diffs = {
        "macd": F.col("macd_hist"),
        "ema20": close - F.col("ema20"),
        "sar": F.col("sar_diff"),
        "boll_upper": close - F.col("boll_upper"),
        "boll_lower": close - F.col("boll_lower"),
    }
    indicators = scan(with_bollinger_bands(ranges(bars)), Macd(), Ema(), Sar())
    above_flags = [
        F.when(F.abs(diff) > PRICE_TOLERANCE, diff > 0).alias(name)
        for name, diff in diffs.items()
    ]
    preceding_window = before(symbol_date_window())
    previous_columns = {}
    crossovers = []
    for name in diffs:
        is_above = F.col(name)
        previous_columns[f"{name}_before"] = F.last(is_above, ignorenulls=True).over(
            preceding_window
        )
        previous_columns[f"{name}_date"] = F.max(
            F.when(is_above.isNotNull(), F.col("trade_date"))
        ).over(preceding_window)
        crossover = F.struct(
            F.lit(name).alias("indicator_name"),
            F.when(is_above, "up").otherwise("down").alias("direction"),
            F.col(f"{name}_date").alias("previous_date"),
            (is_above != F.col(f"{name}_before")).alias("crossed"),
        )
        crossovers.append(crossover)
    # Unpivot last so each bar is sorted once. The flags compress well, so fix the partition count to prevent
    # AQE from coalescing partitions by size.
    return (
        indicators.select(*BAR_KEY, *above_flags)
        .repartition(shuffle_partitions(bars.sparkSession), "symbol")
        .withColumns(previous_columns)
        .select(*BAR_KEY, F.inline(F.array(*crossovers)))
        .filter("crossed")
        .drop("crossed")
    )


def signal_episodes(bars: DataFrame) -> DataFrame:
    """Find runs of consecutive overbought or oversold bars, with their length and most extreme RSI."""
    numbered_bars = select_closes(bars).withColumns(
        {
            "bar_no": F.row_number().over(symbol_date_window()),
            "is_last": F.lead("trade_date").over(symbol_date_window()).isNull(),
        }
    )
    # Gaps and islands: the difference between the overall and per-label row numbers is constant within a run.
    label_window = Window.partitionBy("symbol", "label").orderBy("trade_date")
    return (
        filter_trade_signals(with_rsi_signals(numbered_bars))
        .withColumn("episode", F.col("bar_no") - F.row_number().over(label_window))
        .groupBy("symbol", "label", "episode")
        .agg(
            F.min("trade_date").alias("start_date"),
            F.max("trade_date").alias("end_date"),
            F.count("*").alias("bar_count"),
            F.when(F.col("label") == "BUY", F.min("rsi"))
            .otherwise(F.max("rsi"))
            .alias("extreme_rsi"),
            F.bool_or("is_last").alias("is_open"),
        )
        .select(
            "symbol",
            "start_date",
            "end_date",
            "label",
            "bar_count",
            "extreme_rsi",
            "is_open",
        )
    )


def round_trips(bars: DataFrame) -> DataFrame:
    """Return trades that open at a BUY signal and close at the next SELL. A symbol's last trade may still be open.

    Consecutive duplicate signals are dropped, keeping the first. BUY and SELL then alternate, so the exit for
    each BUY is the next row.
    """
    signals = filter_trade_signals(
        filter_positive_close(with_rsi_signals(select_closes(bars)))
    )
    is_repeated = F.col("label").eqNullSafe(F.lag("label").over(symbol_date_window()))
    signal_changes = signals.withColumn("repeated", is_repeated).filter(
        ~F.col("repeated")
    )
    trades = signal_changes.select(
        "symbol",
        "label",
        F.col("trade_date").alias("entry_date"),
        F.col("close_price").alias("entry_price"),
        F.lead("trade_date").over(symbol_date_window()).alias("exit_date"),
        F.lead("close_price").over(symbol_date_window()).alias("exit_price"),
    )
    trade_metrics = {
        "trip_return": price_return(F.col("entry_price"), F.col("exit_price")),
        "days_held": F.datediff("exit_date", "entry_date"),
    }
    return (
        trades.filter(F.col("label") == "BUY").drop("label").withColumns(trade_metrics)
    )
