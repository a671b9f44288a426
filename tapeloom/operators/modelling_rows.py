"""Modelling dataset that joins prices, put/call ratios and news into one row per symbol and trading day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeloom.functions.windows import before
from tapeloom.operators.bars import BAR_KEY, select_closes
from tapeloom.operators.days import asof_join
from tapeloom.operators.indicators import with_returns, with_rsi_signals
from tapeloom.operators.recurrences import Macd

PRICE_FEATURES = [
    "close_price",
    "rsi",
    "rsi_flag",
    "macd_hist",
    "daily_return",
    "volatility_5",
]


def modelling_rows(
    bars: DataFrame,
    daily_pcr: DataFrame,
    daily_news: DataFrame,
    pcr_within_days: int = 5,
) -> DataFrame:
    """Return each bar's price features, latest put/call ratio and news since the previous bar, with no look-ahead."""
    ratios = daily_pcr.select(
        "symbol", F.col("trade_date").alias("pcr_date"), "pcr_ratio"
    )
    joined_df = asof_join(
        with_pooled_news(select_closes(bars), daily_news),
        ratios,
        "trade_date",
        "pcr_date",
        pcr_within_days,
    )
    return with_rsi_signals(with_returns(joined_df), Macd()).select(
        *BAR_KEY,
        *PRICE_FEATURES,
        "pcr_date",
        "pcr_ratio",
        "headline_count",
        "mean_sentiment",
    )


def with_pooled_news(bars: DataFrame, daily_news: DataFrame) -> DataFrame:
    """Add the headline count and mean sentiment since the previous bar, so weekend news rolls forward to Monday.

    A symbol's first bar includes only same-day headlines.
    """
    news = daily_news.select(
        "symbol",
        F.col("news_date").alias("trade_date"),
        "headline_count",
        "mean_sentiment",
    )
    is_bar = F.col("headline_count").isNull()
    preceding_rows = before(Window.partitionBy("symbol").orderBy("trade_date", is_bar))
    # The count of preceding bars is a group key shared by each bar and the news days leading up to it.
    timeline = bars.unionByName(news, allowMissingColumns=True).withColumn(
        "_bar_no", F.count_if(is_bar).over(preceding_rows)
    )
    bar_window = Window.partitionBy(
        "symbol", "_bar_no", F.when(F.col("_bar_no") == 0, F.col("trade_date"))
    )
    news_totals = timeline.select(
        *bars.columns,
        is_bar.alias("_is_bar"),
        F.sum("headline_count").over(bar_window).alias("_count"),
        F.sum(F.col("headline_count") * F.col("mean_sentiment"))
        .over(bar_window)
        .alias("_total"),
    )
    return news_totals.filter("_is_bar").select(
        *bars.columns,
        F.coalesce("_count", F.lit(0)).alias("headline_count"),
        (F.col("_total") / F.col("_count")).alias("mean_sentiment"),
    )
