"""Market-wide aggregates and risk metrics over the stored bars.

If `store_dir` is given, queries read the bars loaded into that store instead of the raw history.
"""

from pyspark.sql import DataFrame, SparkSession

from tapeloom.operators import market, peers, sketches
from tapeloom.plans.common import clean_bars, daily_returns, read


def market_breadth(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count the symbols that are advancing, declining, above their moving average, overbought or oversold each day."""
    return market.compute_breadth(clean_bars(spark, data_dir, store_dir))


def top_movers(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the top ten gainers and losers for each trading day."""
    return market.biggest_moves(daily_returns(spark, data_dir, store_dir))


def sector_index(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute an equal-weight daily index for each sector."""
    return market.sector_indices(
        daily_returns(spark, data_dir, store_dir), read(spark, data_dir, "listings")
    )


def max_drawdown(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute each symbol's maximum drawdown and recovery date."""
    return market.max_drawdowns(clean_bars(spark, data_dir, store_dir))


def rolling_market_beta(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute each symbol's rolling beta and correlation against the equal-weight market over 60 returns."""
    return market.market_betas(daily_returns(spark, data_dir, store_dir))


def peer_correlations(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each symbol's three most correlated industry peers."""
    return peers.top_correlated_peers(
        daily_returns(spark, data_dir, store_dir), read(spark, data_dir, "listings")
    )


def approx_return_quantiles(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Estimate return percentiles across all symbols for each day."""
    returns = daily_returns(spark, data_dir, store_dir)
    return sketches.estimate_percentiles(
        returns, "trade_date", "daily_return", (5, 25, 50, 75, 95), "return_count"
    )
