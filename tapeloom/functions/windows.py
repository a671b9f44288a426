"""Window specifications and rolling statistics.

These specifications are for tables already aggregated to one row per day, so partition size is bounded by the
number of days. For series without such a bound, use `tapeloom.operators.long_series`.
"""

from collections.abc import Callable

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def symbol_date_window(date_col: Column | str = "trade_date") -> WindowSpec:
    """Return a window partitioned by symbol and ordered by date."""
    return Window.partitionBy("symbol").orderBy(date_col)


def market_date_window(date_col: Column | str = "trade_date") -> WindowSpec:
    """Return an unpartitioned, date-ordered window for market-wide summaries (only a few hundred rows per year)."""
    return Window.orderBy(date_col)


def so_far(series: WindowSpec) -> WindowSpec:
    """Return the cumulative frame from the start of `series` through the current row."""
    return series.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def before(series: WindowSpec) -> WindowSpec:
    """Return the frame of all preceding rows in `series`, excluding the current row."""
    return series.rowsBetween(Window.unboundedPreceding, -1)


def whole(series: WindowSpec) -> WindowSpec:
    """Return the frame covering the entire partition of `series`."""
    return series.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def trailing_window(series: WindowSpec, size: int) -> WindowSpec:
    """Return the frame of `size` rows ending at the current row."""
    return series.rowsBetween(1 - size, Window.currentRow)


def rolling(
    agg_func: Callable[[Column], Column], value: Column, series: WindowSpec, size: int
) -> Column:
    """Apply `agg_func` over the trailing `size` rows; null unless the frame has `size` non-null values."""
    frame = trailing_window(series, size)
    return F.when(F.count(value).over(frame) == size, agg_func(value).over(frame))
