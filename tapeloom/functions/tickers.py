"""Conversion between exchange symbols and vendor tickers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Suffix that vendors append to symbols listed on the home exchange.
TICKER_SUFFIX = ".NS"


def symbol_to_ticker(symbol: Column) -> Column:
    """Convert an exchange symbol to its vendor ticker."""
    return F.concat(symbol, F.lit(TICKER_SUFFIX))


def symbol_of(ticker: Column) -> Column:
    """Convert a vendor ticker to its exchange symbol; null for indices and other exchanges."""
    return F.when(
        ticker.endswith(TICKER_SUFFIX),
        F.left(ticker, F.length(ticker) - len(TICKER_SUFFIX)),
    )
