"""Filters, joins and put/call aggregations for option legs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeloom.functions.numbers import finite, sum_where
from tapeloom.operators.skew import balanced_join

# Exchange codes for stock options, calls and puts.
STOCK_OPTION = "OPTSTK"
CALL = "CE"
PUT = "PE"

SYMBOL_DAY = ["symbol", "trade_date"]
CONTRACT_KEY = ["symbol", "option_type", "strike", "expiry_date"]


@dataclass(frozen=True)
class Measure:
    """A numeric leg column to sum, and the output column names for its put and call totals."""

    amount: str
    puts: str = "put_contracts"
    calls: str = "call_contracts"

    def totals(self) -> list[Column]:
        """Return conditional sums for puts and calls, 0 for a missing side. A single pass avoids an outer join."""
        amount = F.col(self.amount)
        return [
            sum_where(is_put(), amount).alias(self.puts),
            sum_where(is_call(), amount).alias(self.calls),
        ]

    def ratio(self) -> Column:
        """Return the put/call ratio, or null if the call total is zero."""
        return F.try_divide(self.puts, self.calls)


OPEN_INTEREST = Measure("open_interest")
TRADED_VOLUME = Measure("volume", "put_volume", "call_volume")


def is_call() -> Column:
    return F.col("option_type") == CALL


def is_put() -> Column:
    return F.col("option_type") == PUT


def has_both_sides() -> Column:
    """Return an aggregate expression that is true if the group contains both a call and a put."""
    return F.bool_or(is_call()) & F.bool_or(is_put())


def filter_stock_options(staged_df: DataFrame) -> DataFrame:
    """Keep the staged rows that are stock option calls or puts."""
    return staged_df.filter(
        (F.col("instrument") == STOCK_OPTION) & F.col("option_type").isin(CALL, PUT)
    )


def with_strike(legs: DataFrame) -> DataFrame:
    """Keep the legs that have a finite strike."""
    return legs.filter(finite(F.col("strike")).isNotNull())


def filter_valid_contracts(legs: DataFrame) -> DataFrame:
    """Keep the legs that have a finite strike and a non-null expiry."""
    return with_strike(legs).filter(F.col("expiry_date").isNotNull())


def filter_optionable(df: DataFrame, listings: DataFrame) -> DataFrame:
    """Keep the rows whose symbol has listed options.

    Apply this after aggregating. Catalyst pushes the join below the aggregate if the listings are small enough
    to broadcast. Otherwise the join shuffles the aggregated rows rather than all the legs of a skewed symbol.
    """
    return df.join(optionable_symbols(listings), "symbol", "left_semi")


def aggregate_legs(
    legs: DataFrame,
    listings: DataFrame | None,
    keys: Sequence[str],
    *aggregates: Column
) -> DataFrame:
    """Aggregate legs by symbol, day and `keys`. If `listings` is given, keep only optionable symbols."""
    totals = legs.groupBy(*SYMBOL_DAY, *keys).agg(*aggregates)
    if listings is None:
        return totals
    if "strike" not in keys:
        return filter_optionable(totals, listings)
    # Use a skew-aware join: unlike days and expiries, the number of strikes per symbol is unbounded.
    return balanced_join(
        totals, optionable_symbols(listings), ["symbol"], "strike", "left_semi"
    )


def join_on_symbol_day(
    strikes_df: DataFrame, daily_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join strike-level rows to a table with one row per symbol and day, spreading skewed keys across tasks."""
    return balanced_join(strikes_df, daily_df, SYMBOL_DAY, "strike", how)


def optionable_symbols(listings: DataFrame) -> DataFrame:
    """Return the symbols that have listed options."""
    return listings.filter("has_options").select("symbol")
