"""Validate raw price downloads and conform them to the bar schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeloom.functions.tickers import symbol_of, symbol_to_ticker
from tapeloom.functions.times import parse_date
from tapeloom.operators.bars import BAR_COLUMNS, with_finite_prices
from tapeloom.operators.loads import ACCEPTED

UNKNOWN_TICKER = "unknown_ticker"


def validate_downloads(downloads: DataFrame, listings: DataFrame | None) -> DataFrame:
    """Add a symbol, trade date and status ('accepted' or a rejection reason) to each downloaded row.

    Without `listings`, every ticker on the home exchange is treated as known. Invalid prices never cause a rejection,
    and duplicates are retained. Also supports streaming DataFrames.
    """
    parsed_df = with_finite_prices(downloads).withColumn(
        "trade_date", parse_date(F.col("date_text"))
    )
    if listings is None:
        with_symbol_df = parsed_df.withColumn("symbol", symbol_of(F.col("ticker")))
    else:
        with_symbol_df = parsed_df.join(
            listings.select(
                "symbol", symbol_to_ticker(F.col("symbol")).alias("ticker")
            ),
            "ticker",
            "left",
        )
    status = (
        F.when(F.col("symbol").isNull(), UNKNOWN_TICKER)
        .when(F.col("trade_date").isNull(), "bad_date")
        .when(F.col("trade_date") > F.col("run_date"), "future_date")
        .otherwise(ACCEPTED)
    )
    return with_symbol_df.select(
        "row_id", "run_date", *BAR_COLUMNS, status.alias("status")
    )
