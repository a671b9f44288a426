"""Market-wide statistics and per-symbol risk metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeloom.functions.numbers import EPSILON, PRICE_TOLERANCE
from tapeloom.functions.windows import (
    trailing_window,
    market_date_window,
    so_far,
    symbol_date_window,
    whole,
)
from tapeloom.operators.bars import BAR_KEY, select_closes, filter_positive_close
from tapeloom.operators.indicators import with_returns, with_rsi_signals
from tapeloom.operators.merge import top_rows
from tapeloom.operators.recurrences import Ema


def compute_breadth(bars: DataFrame) -> DataFrame:
    """Compute daily market breadth: counts of advancing, declining, above-EMA, overbought and oversold symbols."""
    returns = with_returns(select_closes(bars)).select(
        *BAR_KEY, "close_price", "daily_return"
    )
    daily_counts = (
        with_rsi_signals(returns, Ema())
        .groupBy("trade_date")
        .agg(
            F.count("*").alias("symbol_count"),
            F.count_if(F.col("daily_return") > 0).alias("advancers"),
            F.count_if(F.col("daily_return") < 0).alias("decliners"),
            F.count_if(F.col("close_price") - F.col("ema20") > PRICE_TOLERANCE).alias(
                "above_ema"
            ),
            F.count_if(F.col("rsi_flag") == 1).alias("overbought"),
            F.count_if(F.col("rsi_flag") == -1).alias("oversold"),
        )
    )
    net_advances = F.col("advancers") - F.col("decliners")
    return daily_counts.withColumn(
        "advance_decline_line", F.sum(net_advances).over(so_far(market_date_window()))
    )


def biggest_moves(returns: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` gainers and top `n` losers for each day."""
    daily_return = F.col("daily_return")
    movers = returns.filter(daily_return != 0).withColumn(
        "side", F.when(daily_return > 0, "gainer").otherwise("loser")
    )
    top_movers = top_rows(
        movers,
        ["trade_date", "side"],
        [F.abs(daily_return).desc(), "symbol"],
        n,
        "move_rank",
    )
    return top_movers.select(
        "trade_date", "side", "move_rank", "symbol", "close_price", "daily_return"
    )


def sector_indices(
    returns: DataFrame, listings: DataFrame, base: float = 100
) -> DataFrame:
    """Compute an equal-weight index per sector by compounding its constituents' mean daily return from `base`."""
    constituents = listings.filter(F.col("sector").isNotNull()).select(
        "symbol", "sector"
    )
    sector_returns = (
        returns.join(constituents, "symbol")
        .groupBy("sector", "trade_date")
        .agg(
            F.count("*").alias("member_count"),
            F.avg("daily_return").alias("mean_return"),
        )
    )
    growth = F.product(1 + F.col("mean_return")).over(
        so_far(Window.partitionBy("sector").orderBy("trade_date"))
    )
    return sector_returns.withColumn("index_level", base * growth)


def max_drawdowns(bars: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown, with its peak, trough and recovery dates."""
    close = F.col("close_price")
    trade_date = F.col("trade_date")
    # The minimum of this struct is the deepest drawdown, with ties broken by earliest date.
    drawdown = F.struct(
        (close / F.col("peak") - 1).alias("change"),
        trade_date.alias("trough_date"),
        "peak",
    )
    drawdown_df = (
        filter_positive_close(bars)
        .withColumn("peak", F.max(close).over(so_far(symbol_date_window())))
        .withColumn("worst", F.min(drawdown).over(whole(symbol_date_window())))
    )
    trough_date = F.col("worst.trough_date")
    has_drawdown = F.col("worst.change") < 0
    at_peak = has_drawdown & (close >= F.col("worst.peak"))
    return drawdown_df.groupBy("symbol").agg(
        F.abs(F.min("worst.change")).alias("max_drawdown"),
        F.min(F.when(at_peak, trade_date)).alias("peak_date"),
        F.min(F.when(has_drawdown, trough_date)).alias("trough_date"),
        F.min(F.when(at_peak & (trade_date > trough_date), trade_date)).alias(
            "recovery_date"
        ),
    )


def market_betas(returns: DataFrame, size: int = 60) -> DataFrame:
    """Compute each symbol's rolling beta and correlation against the equal-weight market over `size` returns."""
    market_returns = returns.groupBy("trade_date").agg(
        F.avg("daily_return").alias("market_return")
    )
    window = trailing_window(symbol_date_window(), size)
    # Safe to broadcast: the market series has one row per trading day, regardless of the number of symbols.
    moments = returns.join(F.broadcast(market_returns), "trade_date").select(
        *BAR_KEY,
        F.row_number().over(symbol_date_window()).alias("return_no"),
        F.covar_samp("daily_return", "market_return").over(window).alias("covariance"),
        F.stddev_samp("daily_return").over(window).alias("own_spread"),
        F.stddev_samp("market_return").over(window).alias("market_spread"),
    )
    symbol_std, market_std = (
        F.when(F.col(name) >= EPSILON, F.col(name))
        for name in ("own_spread", "market_spread")
    )
    return moments.filter(F.col("return_no") >= size).select(
        *BAR_KEY,
        (F.col("covariance") / (market_std * market_std)).alias("beta"),
        (F.col("covariance") / (symbol_std * market_std)).alias("correlation"),
    )
