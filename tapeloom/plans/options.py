"""Put/call ratio (PCR) and open interest queries over the staged option legs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeloom.functions.signals import pcr_level
from tapeloom.operators import open_interest, pcr, pcr_signals, sketches
from tapeloom.operators.legs import filter_stock_options
from tapeloom.plans.common import clean_bars, read_inputs


def _read_lines_and_listings(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_inputs(spark, data_dir, "option_legs", "listings")


def pcr_by_strike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the open-interest put/call ratio and its level flag per symbol, day and strike."""
    legs, listings = _read_lines_and_listings(spark, data_dir)
    return pcr.with_first_expiry(pcr.strike_ratios(legs, listings), legs).select(
        *pcr_signals.STRIKE_KEY,
        "expiry_date",
        "put_contracts",
        "call_contracts",
        "pcr_ratio",
        pcr_level(F.col("pcr_ratio")).alias("pcr_flag"),
    )


def strike_pcr_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spike and dip signals over the full per-strike history, with windows that span days."""
    ratios = pcr.strike_ratios(*_read_lines_and_listings(spark, data_dir)).select(
        *pcr_signals.STRIKE_KEY, "pcr_ratio"
    )
    return pcr_signals.with_strike_signals(ratios).drop("pcr_flag")


def same_strike_pcr_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spike and dip signals for each strike relative to its own trailing five days."""
    ratios = pcr.strike_ratios(*_read_lines_and_listings(spark, data_dir)).select(
        *pcr_signals.STRIKE_KEY, "pcr_ratio"
    )
    return pcr_signals.with_same_strike_signals(ratios).drop("pcr_flag")


def volume_pcr_by_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the traded-volume put/call ratio per symbol, day and expiry."""
    legs, listings = _read_lines_and_listings(spark, data_dir)
    return pcr.expiry_ratios(filter_stock_options(legs), listings).withColumn(
        "pcr_ratio", F.col("pcr_ratio").cast("double")
    )


def daily_symbol_pcr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily open-interest put/call ratio, with its five-day mean, band flag and trade label."""
    return pcr_signals.with_daily_signals(
        pcr.daily_ratios(*_read_lines_and_listings(spark, data_dir))
    ).drop("leg_count")


def market_pcr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily put/call ratios per sector and for the whole market."""
    return pcr.sector_ratios(*_read_lines_and_listings(spark, data_dir))


def pcr_by_moneyness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute put/call ratios for strikes below, near and above the underlying's latest known close."""
    return pcr.moneyness_ratios(
        pcr.strike_ratios(*_read_lines_and_listings(spark, data_dir)),
        clean_bars(spark, data_dir),
    )


def open_interest_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily change in put and call open interest, split into opened, closed and expired positions."""
    return open_interest.open_interest_changes(
        *_read_lines_and_listings(spark, data_dir)
    )


def open_interest_walls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three strikes by put open interest (support) and by call open interest (resistance)."""
    return open_interest.top_open_interest_strikes(
        *_read_lines_and_listings(spark, data_dir)
    )


def max_pain_strike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the settlement strike that minimizes the total payout to option holders."""
    return open_interest.max_pain(*_read_lines_and_listings(spark, data_dir))


def approx_pcr_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of each symbol's per-strike ratios, for setting per-symbol high and low thresholds."""
    ratios = pcr.strike_ratios(*_read_lines_and_listings(spark, data_dir))
    return sketches.estimate_percentiles(
        ratios, "symbol", "pcr_ratio", (10, 50, 90), "ratio_count"
    )


def approx_traded_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct option contracts traded per sector and week."""
    return sketches.estimate_traded_contracts(
        *_read_lines_and_listings(spark, data_dir)
    )
