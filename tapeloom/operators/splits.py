"""Detect unadjusted stock splits in the stored prices and back-adjust for them.

The daily load is append-only, so after a split a symbol's historical bars keep their pre-split prices. Every
indicator then misreads the split as a crash.
"""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tapeloom.functions.numbers import positive_or_null
from tapeloom.functions.windows import before, symbol_date_window
from tapeloom.operators.bars import BAR_KEY, PRICES


def adjust_for_splits(bars: DataFrame, tolerance: float = 0.1) -> DataFrame:
    """Back-adjust bars to each symbol's latest share basis, dividing prices and multiplying volumes by `adjustment`.

    A bar has a `split_ratio` of n if its open and close are both within `tolerance` of the previous close divided
    by n. n is any integer of 2 or more, or 1.5 or 2.5, which are harder to distinguish from real crashes and use half
    the tolerance. Reverse splits are detected symmetrically and have a ratio of 1/n.

    The closes before and after those two bars must also be roughly consistent with them, so that a bad print and its
    reversal are not treated as splits. A jump on the latest priced bar therefore only gets a `pending_ratio` until the
    next bar confirms it.
    """
    close = positive_or_null(F.col("close_price"))
    asc_window = symbol_date_window()
    desc_window = symbol_date_window(F.desc("trade_date"))
    close_ratio = F.col("previous") / close
    jump = F.greatest(close_ratio, 1 / close_ratio)
    split_factor = F.when(jump < 3, F.round(2 * jump) / 2).otherwise(F.round(jump))
    candidate_ratio = F.when(
        split_factor > 1,
        F.when(close_ratio > 1, split_factor).otherwise(1 / split_factor),
    )

    def lag_non_null(value: Column, window: WindowSpec) -> Column:
        return F.last(value, ignorenulls=True).over(before(window))

    def is_near_prev_close(price: Column, rel_tolerance: Column | float) -> Column:
        return F.coalesce(
            F.abs(price / F.col("previous") - 1) <= rel_tolerance, F.lit(True)
        )

    ratio = F.col("ratio")
    adjustment = F.col("adjustment")
    split_tolerance = F.when(split_factor % 1 == 0, tolerance).otherwise(tolerance / 2)
    is_confirmed = F.col("next").isNotNull()
    matches_ratio = is_near_prev_close(
        F.col("open_price") * ratio, split_tolerance
    ) & is_near_prev_close(close * ratio, split_tolerance)
    is_persistent = is_near_prev_close(
        F.col("earlier"), 3 * tolerance
    ) & is_near_prev_close(F.col("next") * ratio, 3 * tolerance)
    return (
        bars.withColumn("previous", lag_non_null(close, asc_window))
        .withColumn(
            "earlier",
            lag_non_null(F.when(close.isNotNull(), F.col("previous")), asc_window),
        )
        .withColumns(
            {"next": lag_non_null(close, desc_window), "ratio": candidate_ratio}
        )
        .withColumn("ratio", F.when(matches_ratio & is_persistent, ratio))
        .withColumns(
            {
                "split_ratio": F.when(is_confirmed, ratio),
                "pending_ratio": F.when(~is_confirmed, ratio),
            }
        )
        .withColumn(
            "adjustment",
            F.coalesce(F.product("split_ratio").over(before(desc_window)), F.lit(1.0)),
        )
        .select(
            *BAR_KEY,
            *[(F.col(name) / adjustment).alias(name) for name in PRICES],
            F.round(F.col("volume") * adjustment).try_cast("bigint").alias("volume"),
            "split_ratio",
            "adjustment",
            "pending_ratio",
        )
    )
