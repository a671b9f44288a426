"""As-of joins and rolling calendar-day aggregations for tables with a daily grain."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeloom.functions.windows import so_far


def asof_join(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str,
    within_days: int | None = None,
) -> DataFrame:
    """Join each `left` row to its symbol's latest `right` row on or before its date, with nulls if unmatched.

    `within_days` limits the age of a match. Both sides must have at most one row per symbol and date and share
    no column except `symbol`. Uses a union and a single sort, so no row pairs are generated.
    """
    right_columns = [name for name in right.columns if name != "symbol"]
    candidates = right.select(
        "symbol",
        F.col(right_on).alias(left_on),
        F.struct(*right_columns).alias("_offer"),
    )
    window = Window.partitionBy("symbol").orderBy(left_on, F.col("_offer").isNull())
    matched = (
        left.unionByName(candidates, allowMissingColumns=True)
        .withColumn("_match", F.last("_offer", ignorenulls=True).over(so_far(window)))
        .filter(F.col("_offer").isNull())
    )
    match = F.col("_match")
    if within_days is not None:
        match = F.when(F.datediff(left_on, match[right_on]) <= within_days, match)
    return matched.select(
        *left.columns, *[match[name].alias(name) for name in right_columns]
    )


def aggregate_trailing_days(
    df: DataFrame,
    keys: Sequence[str],
    date_column: str,
    window_days: int,
    keep_columns: Sequence[str],
    *aggregates: Column
) -> DataFrame:
    """Compute `aggregates` per key over the `window_days` days ending on each row's date, retaining `keep_columns`.

    Each row is exploded to the dates it contributes to, so the work stays parallel even with few or no keys.
    """
    day_offset = F.col("_age")
    return (
        df.withColumn("_age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1))))
        .groupBy(*keys, F.date_add(date_column, day_offset).alias(date_column))
        .agg(
            F.any_value(F.when(day_offset == 0, F.struct(*keep_columns)), True).alias(
                "_own"
            ),
            F.struct(*aggregates).alias("_span"),
        )
        .filter(F.col("_own").isNotNull())
        .select(*keys, date_column, "_own.*", "_span.*")
    )
