"""Numeric helpers. A missing value is always null, never NaN, because Spark sorts NaN above every number."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Differences and deviations smaller than this are floating-point noise.
EPSILON = 1e-9

# Prices that differ by less than this are treated as equal.
PRICE_TOLERANCE = 1e-6


def finite(value: Column) -> Column:
    """Return `value`, or null if it is NaN or infinite."""
    return F.when(F.abs(value) < float("inf"), value)


def positive_or_null(value: Column) -> Column:
    """Return `value` if it is finite and positive, otherwise null."""
    return F.when((value > 0) & (value < float("inf")), value)


def price_return(start_price: Column, end_price: Column) -> Column:
    """Compute the simple return between two prices; null unless both are positive."""
    return positive_or_null(end_price) / positive_or_null(start_price) - 1


def zscore(deviation: Column, stddev: Column) -> Column:
    """Return `deviation` divided by `stddev`, or null if `stddev` is below `EPSILON`."""
    return F.when(stddev >= EPSILON, F.try_divide(deviation, stddev))


def sum_where(condition: Column, amount: Column) -> Column:
    """Sum `amount` over the rows that match `condition`, returning 0 if there are none."""
    return F.coalesce(F.sum(F.when(condition, amount)), F.lit(0))


def fraction_where(condition: Column) -> Column:
    """Return the fraction of rows that match `condition`, ignoring rows where it is null."""
    return F.avg(condition.cast("int"))


def rounded_ratio(
    numerator: Column, denominator: Column, scale: int, zero_substitute: Decimal
) -> Column:
    """Divide two counts with half-even rounding, replacing a zero denominator with `zero_substitute`.

    The result is a decimal because a double cannot represent a rounding tie such as 1.015 exactly.
    """
    dividend = numerator.cast("decimal(19,0)")
    divisor = denominator.cast("decimal(19,0)")
    result_type = f"decimal(32,{scale})"
    fallback = (dividend * F.lit(int(1 / zero_substitute))).cast(result_type)
    return F.when(denominator == 0, fallback).otherwise(
        F.bround(dividend / divisor, scale).cast(result_type)
    )
