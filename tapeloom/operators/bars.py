"""Clean daily bars, deduplicated to one row per symbol and date.

All price operators expect this input. A symbol's row count is bounded by the number of calendar days regardless
of the raw data volume, which makes per-symbol windows and scans safe.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeloom.functions.numbers import finite
from tapeloom.functions.windows import symbol_date_window
from tapeloom.operators.merge import keep_last

BAR_KEY = ["symbol", "trade_date"]
HIGH_LOW_CLOSE = ("high_price", "low_price", "close_price")
PRICES = ["open_price", *HIGH_LOW_CLOSE]
BAR_VALUES = [*PRICES, "volume"]
BAR_COLUMNS = [*BAR_KEY, *BAR_VALUES]


def with_finite_prices(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite prices with nulls."""
    return df.withColumns({name: finite(F.col(name)) for name in PRICES})


def stored_bars(history: DataFrame) -> DataFrame:
    """Clean bars from the raw store, dropping null dates and keeping the last stored row per symbol and date."""
    valid_bars = with_finite_prices(history.filter(F.col("trade_date").isNotNull()))
    return keep_last(valid_bars, BAR_KEY, ["bar_id"]).select(*BAR_COLUMNS)


def clean_downloaded_bars(downloads: DataFrame) -> DataFrame:
    """Deduplicate accepted downloads, keeping the latest bar per symbol and date along with its `run_date`."""
    order_columns = ["run_date", "row_id"]
    return keep_last(
        downloads.select(*BAR_COLUMNS, *order_columns), BAR_KEY, order_columns
    ).drop("row_id")


def select_closes(bars: DataFrame) -> DataFrame:
    """Select the key columns and the close price."""
    return bars.select(*BAR_KEY, "close_price")


def ranges(bars: DataFrame) -> DataFrame:
    """Select the key columns and the high, low and close prices."""
    return bars.select(*BAR_KEY, *HIGH_LOW_CLOSE)


def filter_positive_close(bars: DataFrame) -> DataFrame:
    """Return the bars with a positive close price."""
    return bars.filter(F.col("close_price") > 0)


def with_traded_return(bars: DataFrame) -> DataFrame:
    """Keep bars with a positive close and add `daily_return` since the previous such bar, regardless of date gaps."""
    previous_close = F.lag("close_price").over(symbol_date_window())
    return filter_positive_close(bars).withColumn(
        "daily_return", F.col("close_price") / previous_close - 1
    )


def traded_returns(bars: DataFrame) -> DataFrame:
    """Apply `with_traded_return` and drop each symbol's first bar, which has no return."""
    return with_traded_return(bars).filter(F.col("daily_return").isNotNull())


def resample(bars: DataFrame, grains: tuple[str, ...] = ("week", "month")) -> DataFrame:
    """Resample daily bars to each of `grains`: 'week', 'month', 'quarter' or 'year'."""

    def date_if_not_null(price_column: str) -> Column:
        return F.when(F.col(price_column).isNotNull(), F.col("trade_date"))

    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            F.trunc("trade_date", grain).alias("period_start"),
        )
        for grain in grains
    ]
    return (
        bars.select("*", F.inline(F.array(*periods)))
        .groupBy("symbol", "grain", "period_start")
        .agg(
            F.min_by("open_price", date_if_not_null("open_price")).alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            F.max_by("close_price", date_if_not_null("close_price")).alias(
                "close_price"
            ),
            F.sum("volume").alias("volume"),
            F.count("*").alias("bar_count"),
        )
    )
