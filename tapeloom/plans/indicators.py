"""Technical indicators over the stored bars, with one query per indicator family.

If `store_dir` is given, queries read the bars loaded into that store instead of the raw history.
"""

from pyspark.sql import DataFrame, SparkSession

from tapeloom.operators import indicators
from tapeloom.operators.bars import (
    BAR_KEY,
    HIGH_LOW_CLOSE,
    select_closes,
    ranges,
    resample,
)
from tapeloom.operators.recurrences import ADX_TREND, SAR_TREND, Atr, Ema, Macd
from tapeloom.operators.scan import scan
from tapeloom.operators.splits import adjust_for_splits
from tapeloom.plans.common import clean_bars


def ema_trend(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute the 20-bar exponential moving average (EMA) of the close."""
    return scan(select_closes(clean_bars(spark, data_dir, store_dir)), Ema())


def macd_lines(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute the MACD (12, 26, 9) line, signal line and histogram."""
    return scan(select_closes(clean_bars(spark, data_dir, store_dir)), Macd()).drop(
        "close_price"
    )


def rsi_signals(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute the 14-bar relative strength index (RSI), with its flag and BUY, SELL or HOLD label."""
    return indicators.with_rsi_signals(
        select_closes(clean_bars(spark, data_dir, store_dir))
    ).drop("close_price")


def average_true_range(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute each bar's true range and the 14-bar average true range (ATR)."""
    return scan(ranges(clean_bars(spark, data_dir, store_dir)), Atr()).drop(
        *HIGH_LOW_CLOSE
    )


def adx_trend(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute the 14-bar average directional index (ADX), with its change and five-bar moving average."""
    return scan(ranges(clean_bars(spark, data_dir, store_dir)), *ADX_TREND).drop(
        *HIGH_LOW_CLOSE
    )


def parabolic_sar(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute the parabolic SAR, the close's distance from it and the five-bar moving average of that distance."""
    return scan(ranges(clean_bars(spark, data_dir, store_dir)), *SAR_TREND).drop(
        *HIGH_LOW_CLOSE
    )


def bollinger_bands(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute the upper and lower 20-bar Bollinger bands."""
    return indicators.with_bollinger_bands(
        select_closes(clean_bars(spark, data_dir, store_dir))
    )


def price_levels(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute the pivot, Fibonacci and Camarilla support and resistance levels for each bar."""
    levels = [level.alias(name) for name, level in indicators.price_levels().items()]
    return clean_bars(spark, data_dir, store_dir).select(*BAR_KEY, *levels)


def returns_volatility(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute simple returns, log returns and five-bar rolling volatility."""
    return indicators.with_returns(
        select_closes(clean_bars(spark, data_dir, store_dir))
    ).drop("close_price")


def rolling_close_stats(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute the five-bar rolling mean, standard deviation and momentum of the close, plus lagged closes."""
    return indicators.with_close_stats(
        select_closes(clean_bars(spark, data_dir, store_dir))
    ).drop("close_price")


def resample_bars(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Resample daily bars to weekly and monthly bars."""
    return resample(clean_bars(spark, data_dir, store_dir))


def split_adjusted_bars(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Adjust bars for stock splits inferred from their prices."""
    return adjust_for_splits(clean_bars(spark, data_dir, store_dir))
