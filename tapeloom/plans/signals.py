"""Screens, events and backtests built on the indicators, put/call ratios and news sentiment scores."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tapeloom.operators import backtests, events
from tapeloom.operators.bars import clean_downloaded_bars, ranges
from tapeloom.operators.indicators import with_rsi_signals
from tapeloom.operators.loads import accepted, extend_series
from tapeloom.operators.modelling_rows import modelling_rows
from tapeloom.operators.recurrences import Adx, Atr, Macd, Sar
from tapeloom.plans.common import (
    DEFAULT_TODAY,
    clean_bars,
    daily_company_sentiment,
    open_store,
    read_inputs,
)
from tapeloom.plans.options import daily_symbol_pcr
from tapeloom.sources.vendor_bars import validate_downloads

SCREENED_FEATURES = "rsi macd_hist daily_return volatility_5 pcr_ratio headline_count mean_sentiment".split()


def latest_signal_screen(
    spark: SparkSession,
    data_dir: str,
    today: date = DEFAULT_TODAY,
    store_dir: str | None = None,
) -> DataFrame:
    """Return the morning screen: symbols that are overbought or oversold on their latest stored or downloaded bar.

    If `store_dir` is given, read the features that the price job stored there instead of computing them.
    """
    if store_dir:
        return events.latest_signals(
            open_store(spark, store_dir).bar_features().read(missing_ok=False), today
        )
    validated_downloads = validate_downloads(
        *read_inputs(spark, data_dir, "vendor_bars", "listings")
    )
    bars = extend_series(
        clean_bars(spark, data_dir),
        clean_downloaded_bars(accepted(validated_downloads)),
    )
    return events.latest_signals(
        with_rsi_signals(ranges(bars), Macd(), Atr(), Adx(), Sar()), today
    )


def daily_feature_table(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write and return a table of price indicators, put/call ratios and news sentiment per symbol and trading day."""
    return (
        open_store(spark, store_dir)
        .modelling_rows()
        .replace(_build_modelling_rows(spark, data_dir))
    )


def feature_predictive_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute information coefficients: how well each feature ranks the symbols by their next return each day."""
    return backtests.information_coefficients(
        _build_modelling_rows(spark, data_dir), SCREENED_FEATURES
    )


def _build_modelling_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return modelling_rows(
        clean_bars(spark, data_dir),
        daily_symbol_pcr(spark, data_dir),
        daily_company_sentiment(spark, data_dir),
    )


def indicator_crossovers(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find the days when MACD crosses its signal line, or the close crosses its moving average, stop or a band."""
    return events.detect_crossovers(clean_bars(spark, data_dir, store_dir))


def rsi_signal_episodes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return runs of consecutive overbought or oversold bars, with their length and extreme value."""
    return events.signal_episodes(clean_bars(spark, data_dir, store_dir))


def rsi_round_trips(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Pair each BUY signal with the next SELL signal and compute the return between them."""
    return events.round_trips(clean_bars(spark, data_dir, store_dir))


def backtest_signal_portfolio(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute the daily value and drawdown of a portfolio that trades all BUY and SELL labels, versus the market."""
    return backtests.signal_portfolio(clean_bars(spark, data_dir, store_dir))


def signal_forward_returns(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute the 1, 3, 5 and 10-bar forward returns for each RSI label."""
    return backtests.forward_returns_by_label(clean_bars(spark, data_dir, store_dir))


def rsi_parameter_sweep(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compare RSI periods and thresholds by the forward returns of their signals."""
    return backtests.sweep_rsi(clean_bars(spark, data_dir, store_dir))


def price_level_hits(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute the next-bar hit rate of each pivot, Fibonacci and Camarilla level."""
    return backtests.level_hit_rates(clean_bars(spark, data_dir, store_dir))


def signal_agreement_returns(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute next-bar returns for every combination of price, option and news signals."""
    return backtests.returns_by_signal_combination(
        clean_bars(spark, data_dir, store_dir),
        daily_symbol_pcr(spark, data_dir),
        daily_company_sentiment(spark, data_dir),
    )


def news_event_returns(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute the 1 and 5-bar forward returns for each day on which a company has news."""
    return backtests.returns_after_news(
        daily_company_sentiment(spark, data_dir), clean_bars(spark, data_dir, store_dir)
    )
