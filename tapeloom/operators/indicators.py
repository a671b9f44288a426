"""Technical indicators over clean bars, and the full feature table. Windows count bars, not calendar days."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeloom.functions.levels import camarilla_levels, fibonacci_levels, pivot_levels
from tapeloom.functions.numbers import finite
from tapeloom.functions.signals import classify_rsi
from tapeloom.functions.windows import rolling, symbol_date_window, whole
from tapeloom.operators.bars import HIGH_LOW_CLOSE
from tapeloom.operators.recurrences import ADX_TREND, SAR_TREND, Atr, Ema, Macd, Rsi
from tapeloom.operators.scan import Recurrence, resume_scan, scan

FEATURE_SCHEMA = """
    symbol string, trade_date date,
    open_price double, high_price double, low_price double, close_price double, volume bigint,
    ema20 double, macd double, macd_signal double, macd_hist double, rsi double,
    boll_upper double, boll_lower double, atr double,
    pivot double, r1 double, s1 double, r2 double, s2 double, r3 double, s3 double,
    fib_r1 double, fib_r2 double, fib_r3 double, fib_s1 double, fib_s2 double, fib_s3 double,
    cam_r1 double, cam_r2 double, cam_r3 double, cam_r4 double,
    cam_s1 double, cam_s2 double, cam_s3 double, cam_s4 double,
    adx double, adx_change double, sar double, sar_diff double, rolling_adx_5 double, rolling_sar_5 double,
    daily_return double, log_return double, rolling_mean_5 double, rolling_std_5 double,
    momentum_5 double, volatility_5 double, lag_1d double, lag_3d double, lag_5d double, lag_10d double,
    rsi_1 double, rsi_flag int, meaning string, market_mood string, possible_action string, label string"""

# The Bollinger bands have the longest lookback of any window in the feature table.
LONGEST_WINDOW = 20

FEATURE_RECURRENCES = (Ema(), Macd(), Rsi(), Atr(), *ADX_TREND, *SAR_TREND)


def with_bollinger_bands(
    bars: DataFrame, size: int = LONGEST_WINDOW, width: float = 2
) -> DataFrame:
    """Add Bollinger bands: the mean close over `size` bars, plus and minus `width` population standard deviations."""
    close = F.col("close_price")
    bars = bars.withColumns(
        {
            "_mean": rolling(F.avg, close, symbol_date_window(), size),
            "_spread": rolling(F.stddev_pop, close, symbol_date_window(), size) * width,
        }
    )
    # Use the close itself when the window is constant, as averaging can introduce floating-point error.
    middle_band = F.when(F.col("_spread") == 0, close).otherwise(F.col("_mean"))
    bands = {
        "boll_upper": middle_band + F.col("_spread"),
        "boll_lower": middle_band - F.col("_spread"),
    }
    return bars.withColumns(bands).drop("_mean", "_spread")


def with_returns(bars: DataFrame, size: int = 5) -> DataFrame:
    """Add simple and log returns since the previous bar, and the standard deviation of the last `size` returns."""
    gross_return = F.try_divide(
        F.col("close_price"), F.lag("close_price").over(symbol_date_window())
    )
    volatility = rolling(
        F.stddev_samp, F.col("daily_return"), symbol_date_window(), size
    )
    return (
        bars.withColumn("_growth", finite(gross_return))
        .withColumns(
            {"daily_return": F.col("_growth") - 1, "log_return": F.log("_growth")}
        )
        .withColumn(f"volatility_{size}", finite(volatility))
        .drop("_growth")
    )


def with_close_stats(
    bars: DataFrame, size: int = 5, lags: Sequence[int] = (1, 3, 5, 10)
) -> DataFrame:
    """Add the mean, sample standard deviation and momentum of the close over `size` bars, and its `lags`."""
    close = F.col("close_price")
    window = symbol_date_window()
    return bars.withColumns(
        {
            f"rolling_mean_{size}": rolling(F.avg, close, window, size),
            f"rolling_std_{size}": rolling(F.stddev_samp, close, window, size),
            f"momentum_{size}": close - F.lag(close, size).over(window),
            **{f"lag_{lag}d": F.lag(close, lag).over(window) for lag in lags},
        }
    )


def price_levels() -> dict[str, Column]:
    """Return the pivot, Fibonacci and Camarilla levels by column name. All require the bar's high, low and close."""
    high, low, close = (F.col(name) for name in HIGH_LOW_CLOSE)
    return (
        pivot_levels(high, low, close)
        | fibonacci_levels(high, low, close)
        | camarilla_levels(high, low, close)
    )


def with_rsi_signals(bars: DataFrame, *extra_recurrences: Recurrence) -> DataFrame:
    """Add the RSI with its flag and labels. Any `extra_recurrences` are computed in the same scan."""
    return scan(bars, Rsi(), *extra_recurrences).withColumns(classify_rsi(F.col("rsi")))


def with_all_features(bars: DataFrame) -> DataFrame:
    """Add every column of `FEATURE_SCHEMA` with one shuffle, one sort and one scan."""
    return _with_levels_and_rsi_signals(
        scan(_with_window_features(bars), *FEATURE_RECURRENCES)
    )


def with_features_and_state(bars: DataFrame) -> DataFrame:
    """Add all features and, in the same pass, the `is_tail` and `memory` state columns from `scan_incremental`."""
    new_bars = bars.withColumns(
        {"is_new": F.lit(True), "memory": F.lit(None).cast("array<double>")}
    )
    return _with_levels_and_rsi_signals(
        scan_incremental(_with_window_features(new_bars))
    )


def scan_incremental(bars: DataFrame) -> DataFrame:
    """Resume the recurrences and return the trailing `is_new` bars, plus the bars in their lookback window.

    Rows flagged `is_tail` are enough to resume the next run without the symbol's full history.
    """
    lookback = LONGEST_WINDOW - 1
    window = symbol_date_window()
    numbered_bars = bars.withColumns(
        {
            "_in_reach": F.lead("is_new", lookback, True).over(window),
            "_bar_no": F.row_number().over(window),
            "_tail_start": F.greatest(
                F.count("*").over(whole(window)) - lookback + 1, F.lit(1)
            ),
        }
    )
    bar_no = F.col("_bar_no")
    tail_start = F.col("_tail_start")
    scanned_bars = resume_scan(
        numbered_bars, bar_no == tail_start, *FEATURE_RECURRENCES
    ).filter("_in_reach")
    return scanned_bars.withColumn("is_tail", bar_no >= tail_start).drop(
        "_in_reach", "_bar_no", "_tail_start"
    )


def finalize_features(scanned_bars: DataFrame) -> DataFrame:
    """Return the new bars from `scan_incremental`, with every column of `FEATURE_SCHEMA`."""
    return _with_levels_and_rsi_signals(
        _with_window_features(scanned_bars).filter("is_new")
    )


def _with_window_features(bars: DataFrame) -> DataFrame:
    return (
        bars.transform(with_close_stats)
        .transform(with_bollinger_bands)
        .transform(with_returns)
    )


def _with_levels_and_rsi_signals(bars: DataFrame) -> DataFrame:
    return bars.withColumns(
        {**price_levels(), "rsi_1": F.col("rsi"), **classify_rsi(F.col("rsi"))}
    ).drop("true_range")
