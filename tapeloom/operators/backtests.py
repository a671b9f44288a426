"""Backtests of trading signals, price levels and news sentiment."""

from collections.abc import Sequence
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeloom.functions.levels import is_resistance
from tapeloom.functions.numbers import (
    EPSILON,
    PRICE_TOLERANCE,
    price_return,
    fraction_where,
)
from tapeloom.functions.signals import label_by_thresholds
from tapeloom.functions.windows import (
    before,
    market_date_window,
    so_far,
    symbol_date_window,
)
from tapeloom.operators.bars import (
    BAR_KEY,
    select_closes,
    filter_positive_close,
    with_traded_return,
)
from tapeloom.operators.days import asof_join
from tapeloom.operators.indicators import price_levels, with_rsi_signals
from tapeloom.operators.ranks import MAX_DAY_ROWS, daily_rank_correlations
from tapeloom.operators.recurrences import Rsi
from tapeloom.operators.scan import scan


def forward_return(horizon: int) -> Column:
    """Compute the forward return over `horizon` bars, or null unless both closes are positive."""
    return price_return(
        F.col("close_price"), F.lead("close_price", horizon).over(symbol_date_window())
    )


def forward_returns_by_label(
    bars: DataFrame, horizons: Sequence[int] = (1, 3, 5, 10)
) -> DataFrame:
    """Aggregate forward returns across all symbols by horizon and label (BUY, SELL or HOLD)."""
    returns = select_closes(bars).withColumns(
        {f"return_{horizon}": forward_return(horizon) for horizon in horizons}
    )
    outcomes = [
        F.struct(
            F.lit(horizon).alias("horizon"), F.col(f"return_{horizon}").alias("outcome")
        )
        for horizon in horizons
    ]
    return (
        with_rsi_signals(returns)
        .select("label", F.inline(F.array(*outcomes)))
        .filter(F.col("outcome").isNotNull())
        .groupBy("label", "horizon")
        .agg(
            F.count("*").alias("bar_count"),
            F.avg("outcome").alias("mean_return"),
            F.stddev_samp("outcome").alias("std_return"),
            fraction_where(F.col("outcome") > 0).alias("up_share"),
        )
    )


def sweep_rsi(
    bars: DataFrame,
    lengths: Sequence[int] = (7, 14, 21, 28),
    lower_limits: Sequence[int] = (20, 25, 30, 35),
    horizon: int = 5,
) -> DataFrame:
    """Aggregate forward returns by signal for each RSI length and threshold, computing all lengths in one scan."""
    grid_keys = ["rsi_length", "lower_limit", "label"]
    returns = select_closes(bars).withColumn("outcome", forward_return(horizon))
    with_rsi = scan(returns, *[Rsi(length, f"rsi_{length}") for length in lengths])
    rsi_values = [
        F.struct(F.lit(length).alias("rsi_length"), F.col(f"rsi_{length}").alias("rsi"))
        for length in lengths
    ]
    limit = F.col("lower_limit")
    outcome = F.col("outcome")
    results = (
        with_rsi.filter(outcome.isNotNull())
        .select("outcome", F.inline(F.array(*rsi_values)))
        .withColumn("lower_limit", F.explode(F.lit(list(lower_limits))))
        .withColumn(
            "label",
            label_by_thresholds(
                F.col("rsi"),
                limit - EPSILON,
                100 - limit + EPSILON,
                ("SELL", "BUY", None),
            ),
        )
        .filter(F.col("label").isNotNull())
        .groupBy(*grid_keys)
        .agg(
            F.count("*").alias("signal_count"),
            F.avg(outcome).alias("mean_return"),
            fraction_where(
                F.when(F.col("label") == "BUY", outcome > 0).otherwise(outcome < 0)
            ).alias("hit_share"),
        )
    )
    grid_table = pa.table(
        list(zip(*product(lengths, lower_limits, ("BUY", "SELL")))), names=grid_keys
    )
    param_grid = bars.sparkSession.createDataFrame(
        grid_table, "rsi_length int, lower_limit int, label string"
    )
    return param_grid.join(results, grid_keys, "left").fillna(0, ["signal_count"])


def level_hit_rates(bars: DataFrame) -> DataFrame:
    """Compute the next-bar hit rate per symbol and price level. Hits are aggregated in wide format, then unpivoted."""
    levels = {name: level for name, level in price_levels().items() if name != "pivot"}
    next_high = F.col("next_high")
    next_low = F.col("next_low")
    valid_bars = bars.withColumns(
        {
            "next_high": F.lead("high_price").over(symbol_date_window()),
            "next_low": F.lead("low_price").over(symbol_date_window()),
        }
    ).dropna(subset=["high_price", "low_price", "close_price", "next_high", "next_low"])
    distances = {
        name: level - next_high if is_resistance(name) else next_low - level
        for name, level in levels.items()
    }
    hits = [
        F.struct(
            F.lit(name).alias("level_name"),
            F.count_if(distance < PRICE_TOLERANCE).alias("hit_count"),
        )
        for name, distance in distances.items()
    ]
    counts = valid_bars.groupBy("symbol").agg(
        F.count("*").alias("test_count"), F.array(*hits).alias("hits")
    )
    return counts.select("symbol", "test_count", F.inline("hits")).select(
        "symbol",
        "level_name",
        "test_count",
        "hit_count",
        (F.col("hit_count") / F.col("test_count")).alias("hit_share"),
    )


def returns_by_signal_combination(
    bars: DataFrame, daily_pcr: DataFrame, daily_news: DataFrame
) -> DataFrame:
    """Aggregate next-bar returns by the day's RSI label, put/call label and news sentiment."""
    signals = with_rsi_signals(
        select_closes(bars).withColumn("outcome", forward_return(1))
    )
    news_label = label_by_thresholds(
        F.col("mean_sentiment"), -EPSILON, EPSILON, ("positive", "negative", "neutral")
    )
    pcr_labels = daily_pcr.select(*BAR_KEY, F.col("label").alias("pcr_label"))
    news = daily_news.select(
        "symbol", F.col("news_date").alias("trade_date"), news_label.alias("news_mood")
    )
    return (
        signals.filter(F.col("outcome").isNotNull())
        .join(pcr_labels, BAR_KEY, "left")
        .join(news, BAR_KEY, "left")
        .fillna("none", ["pcr_label", "news_mood"])
        .groupBy(F.col("label").alias("rsi_label"), "pcr_label", "news_mood")
        .agg(
            F.count("*").alias("bar_count"),
            F.avg("outcome").alias("mean_return"),
            fraction_where(F.col("outcome") > 0).alias("up_share"),
        )
    )


def returns_after_news(
    daily_news: DataFrame,
    bars: DataFrame,
    horizons: Sequence[int] = (1, 5),
    within_days: int = 5,
) -> DataFrame:
    """As-of join daily news to the forward returns from the latest positive close, at most `within_days` days old."""
    return_columns = [
        forward_return(horizon).alias(f"return_{horizon}") for horizon in horizons
    ]
    returns = filter_positive_close(bars).select(
        "symbol", F.col("trade_date").alias("base_date"), *return_columns
    )
    events = daily_news.select(
        "symbol", "news_date", "headline_count", "mean_sentiment"
    )
    return asof_join(events, returns, "news_date", "base_date", within_days)


def signal_portfolio(bars: DataFrame) -> DataFrame:
    """Compute the daily performance of an equal-weight signal portfolio and the market benchmark.

    Each symbol is held from a BUY to the next SELL. A position's returns exclude the entry bar and include the
    exit bar. Transaction costs are ignored.
    """
    window = symbol_date_window()
    daily_return = F.col("daily_return")
    last_signal = F.last(F.nullif(F.col("label"), F.lit("HOLD")), ignorenulls=True)
    was_held = F.col("held")
    is_held = F.col("holding")
    daily_stats = (
        with_traded_return(with_rsi_signals(select_closes(bars)))
        .withColumn("held", last_signal.over(before(window)).eqNullSafe("BUY"))
        .withColumn("holding", last_signal.over(so_far(window)).eqNullSafe("BUY"))
        .groupBy("trade_date")
        .agg(
            F.count_if(was_held).alias("positions"),
            F.count_if(is_held & ~was_held).alias("entries"),
            F.count_if(was_held & ~is_held).alias("exits"),
            F.coalesce(F.avg(F.when(was_held, daily_return)), F.lit(0.0)).alias(
                "portfolio_return"
            ),
            F.avg(daily_return).alias("market_return"),
        )
        .filter(F.col("market_return").isNotNull())
    )
    cumulative_window = so_far(market_date_window())
    equity_curves = {
        f"{name}_value": F.product(1 + F.col(f"{name}_return")).over(cumulative_window)
        for name in ("portfolio", "market")
    }
    peak = F.greatest(F.max("portfolio_value").over(cumulative_window), F.lit(1.0))
    return daily_stats.withColumns(equity_curves).withColumn(
        "drawdown", 1 - F.col("portfolio_value") / peak
    )


def information_coefficients(
    df: DataFrame,
    features: Sequence[str],
    decimals: int = 8,
    min_symbols: int = 3,
    day_rows: int = MAX_DAY_ROWS,
) -> DataFrame:
    """Compute the mean and standard deviation of each feature's daily rank correlation with the next-bar return.

    Values are rounded first so that floating-point noise does not break ties. Days with fewer than `min_symbols`
    symbols, or with a constant feature or return, are excluded. Days with more than `day_rows` symbols are ranked
    across multiple tasks, which does not change the result.
    """
    rounded_features = F.array(
        *[F.round(F.col(name).cast("double"), decimals) for name in features]
    )
    samples = df.withColumn("outcome", F.round(forward_return(1), decimals)).dropna(
        subset=[*BAR_KEY, "outcome"]
    )
    summary = (
        daily_rank_correlations(
            samples.select(*BAR_KEY, "outcome", rounded_features.alias("values")),
            day_rows,
        )
        .filter((F.col("pairs") >= min_symbols) & F.col("coefficient").isNotNull())
        .groupBy("feature")
        .agg(
            F.count("*").alias("day_count"),
            F.sum("pairs").alias("pair_count"),
            F.avg("coefficient").alias("mean_coefficient"),
            F.stddev_samp("coefficient").alias("std_coefficient"),
        )
    )
    return (
        df.sparkSession.range(len(features), numPartitions=1)
        .toDF("feature")
        .join(summary, "feature", "left")
        .fillna(0, ["day_count", "pair_count"])
        .withColumn("feature", F.lit(list(features))[F.col("feature")])
    )
