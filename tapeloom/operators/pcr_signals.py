"""Rolling means, z-scores and labels of put/call ratios.

The "5-day" window is row-based: it covers five rows of a symbol's history. That equals five days only when there is
one row per day; in the per-strike and per-expiry histories it covers adjacent strikes and expiries.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tapeloom.functions.numbers import zscore
from tapeloom.functions.signals import (
    EXPIRY_ANOMALY_LABELS,
    STRIKE_ANOMALY_LABELS,
    classify_pcr_anomaly,
    pcr_band,
    pcr_level,
    pcr_trade_label,
)
from tapeloom.functions.windows import rolling, symbol_date_window, whole
from tapeloom.operators.long_series import apply_trailing_window
from tapeloom.operators.merge import tail_rows

WINDOW_SIZE = 5

# The z-score uses a window of deviations, each of which is computed from its own window of ratios.
ZSCORE_LOOKBACK = 2 * (WINDOW_SIZE - 1)

STRIKE_ORDER = ["trade_date", "strike"]
STRIKE_KEY = ["symbol", *STRIKE_ORDER]


def with_strike_signals(ratios: DataFrame, limit: float = 2) -> DataFrame:
    """Add the rolling mean, deviation, z-score and flags per symbol, ordered by trade date and strike."""
    scored = apply_trailing_window(
        ratios, ["symbol"], STRIKE_ORDER, ZSCORE_LOOKBACK, _with_rolling_zscore
    )
    return _with_strike_flags(scored, limit)


def with_same_strike_signals(ratios: DataFrame, limit: float = 2) -> DataFrame:
    """Like `with_strike_signals`, but compare each strike with its own last five days instead of adjacent strikes."""
    strike_window = Window.partitionBy("symbol", "strike").orderBy("trade_date")
    return _with_strike_flags(_with_rolling_zscore(ratios, strike_window), limit)


def incremental_strike_signals(
    stored_ratios: DataFrame, new_ratios: DataFrame, limit: float = 2
) -> DataFrame:
    """Return `new_ratios` with signals computed over the merged history. Their keys must not be in `stored_ratios`.

    In the daily history, the first four rows of each date have a null z-score. A snapshot therefore depends on only
    the four preceding rows, and those are the only rows shuffled from the history before the first new date.
    """
    history = stored_ratios.select(
        *STRIKE_KEY, "pcr_ratio", F.lit(True).alias("is_stored")
    )
    is_earlier = F.col("trade_date") < new_ratios.agg(F.min("trade_date")).scalar()
    recent = new_ratios.unionByName(
        history.filter(~is_earlier), allowMissingColumns=True
    )
    lookback = strike_lookback_rows(history.filter(is_earlier))
    merged = recent.unionByName(lookback, allowMissingColumns=True)
    add_statistics = partial(_with_rolling_zscore, blank_day_starts=True)
    scored = apply_trailing_window(
        merged, ["symbol"], STRIKE_ORDER, ZSCORE_LOOKBACK, add_statistics, bulk=recent
    )
    return _with_strike_flags(
        scored.filter(F.col("is_stored").isNull()).drop("is_stored"), limit
    )


def strike_lookback_rows(ratios: DataFrame) -> DataFrame:
    """Return each symbol's trailing per-strike ratios, the only history needed to compute signals for later dates."""
    return tail_rows(ratios, ["symbol"], STRIKE_ORDER, WINDOW_SIZE - 1)


def with_expiry_signals(ratios: DataFrame, limit: float = 1) -> DataFrame:
    """Add signals to decimal per-expiry ratios, rounding intermediate results to four decimal places.

    The z-score compares a ratio with all of its symbol's ratios in `ratios`, including later ones.
    """
    series = Window.partitionBy("symbol").orderBy("trade_date", "expiry_date")
    ratio = F.col("pcr_ratio").cast("double")
    standardised = zscore(
        ratio - F.avg(ratio).over(whole(series)),
        F.stddev_samp(ratio).over(whole(series)),
    )
    statistics = {
        "pcr_5day_avg": F.bround(_decimal_rolling_mean(series), 4),
        "pcr_zscore": F.bround(standardised, 4),
    }
    return _with_trade_signals(ratios.withColumns(statistics), limit)


def with_front_signals(ratios: DataFrame, limit: float = 2) -> DataFrame:
    """Add signals to decimal front-expiry ratios, which have one row per symbol and day.

    The z-score's five-row window includes the current row, so its magnitude is at most 4/sqrt(5). Pass a
    `limit` below 1.79 to detect spikes and dips.
    """
    stddev = rolling(
        F.stddev_samp,
        F.col("pcr_ratio").cast("double"),
        symbol_date_window(),
        WINDOW_SIZE,
    )
    averaged = ratios.withColumns(
        {"pcr_5day_avg": _decimal_rolling_mean(symbol_date_window()), "_spread": stddev}
    )
    scored = averaged.withColumn(
        "pcr_zscore", zscore(_deviation_from_mean(), F.col("_spread"))
    ).drop("_spread")
    return _with_trade_signals(scored, limit)


def with_daily_signals(ratios: DataFrame) -> DataFrame:
    """Add a true five-day mean, the band flag and the trade label to ratios with one row per symbol and day."""
    return _with_label(
        ratios.withColumn(
            "pcr_5day_avg",
            rolling(F.avg, F.col("pcr_ratio"), symbol_date_window(), WINDOW_SIZE),
        )
    )


def _with_rolling_zscore(
    ratios: DataFrame, series: WindowSpec, blank_day_starts: bool = False
) -> DataFrame:
    ratio = F.col("pcr_ratio")
    deviation = F.col("pcr_deviation")
    stddev = rolling(F.stddev_samp, deviation, series, WINDOW_SIZE)
    if blank_day_starts:
        stddev = F.when(
            F.lag("trade_date", WINDOW_SIZE - 1).over(series) == F.col("trade_date"),
            stddev,
        )
    return (
        ratios.withColumn("pcr_5day_avg", rolling(F.avg, ratio, series, WINDOW_SIZE))
        .withColumn("pcr_deviation", ratio - F.col("pcr_5day_avg"))
        .withColumn("_spread", stddev)
        .withColumn("pcr_zscore", zscore(deviation, F.col("_spread")))
        .drop("_spread")
    )


def _with_strike_flags(scored: DataFrame, limit: float) -> DataFrame:
    anomaly = classify_pcr_anomaly(F.col("pcr_zscore"), limit, STRIKE_ANOMALY_LABELS)
    return scored.withColumns(
        {"pcr_spike_dip_signal": anomaly, "pcr_flag": pcr_level(F.col("pcr_ratio"))}
    )


def _decimal_rolling_mean(series: WindowSpec) -> Column:
    return rolling(F.sum, F.col("pcr_ratio"), series, WINDOW_SIZE) / WINDOW_SIZE


def _deviation_from_mean() -> Column:
    return (F.col("pcr_ratio") - F.col("pcr_5day_avg")).cast("double")


def _with_label(averaged: DataFrame) -> DataFrame:
    flagged = averaged.withColumn("pcr_flag", pcr_band(_deviation_from_mean()))
    return flagged.withColumn(
        "label", pcr_trade_label(F.col("pcr_ratio").cast("double"), F.col("pcr_flag"))
    )


def _with_trade_signals(scored: DataFrame, limit: float) -> DataFrame:
    return _with_label(scored).withColumns(
        {
            "pcr_vs_5day_avg": _deviation_from_mean(),
            "pcr_deviation": F.abs(_deviation_from_mean()),
            "pcr_spike_dip_signal": classify_pcr_anomaly(
                F.col("pcr_zscore"), limit, EXPIRY_ANOMALY_LABELS
            ),
            "pcr_ratio": F.col("pcr_ratio").cast("double"),
            "pcr_5day_avg": F.col("pcr_5day_avg").cast("double"),
        }
    )
