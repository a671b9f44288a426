"""Daily cross-sectional Spearman rank correlation. Tied values are assigned their average rank."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tapeloom.operators.bars import BAR_KEY
from tapeloom.operators.long_series import with_running_totals
from tapeloom.operators.skew import balanced_join
from tapeloom.session import target_partition_count
from tapeloom.workspace import materialize_with_count

# Maximum number of symbols per day that one task ranks in memory, at eight bytes per symbol and feature.
MAX_DAY_ROWS = 1_000_000

COEFFICIENT_SCHEMA = pa.schema(
    {"feature": pa.int32(), "pairs": pa.int64(), "coefficient": pa.float64()}
)


def daily_rank_correlations(
    df: DataFrame, max_day_rows: int = MAX_DAY_ROWS
) -> DataFrame:
    """Correlate each `feature` (an index into `values`) with `outcome` per day, returning `pairs` and `coefficient`.

    Each day is shuffled once for all features. Only days over `max_day_rows` are unpivoted and ranked across tasks.
    """
    df, row_count = materialize_with_count(df, "pairs")
    daily_counts = df.groupBy("trade_date").count()
    oversized_days = (
        [day for day, _ in daily_counts.where(F.col("count") > max_day_rows).collect()]
        if row_count > max_day_rows
        else []
    )
    is_oversized = F.col("trade_date").isin(oversized_days)
    regular_df = (
        df.where(~is_oversized)
        .drop("symbol")
        .repartition(target_partition_count(df.sparkSession, row_count), "trade_date")
    )
    coefficients = regular_df.groupBy("trade_date").applyInArrow(
        _correlate_day, from_arrow_schema(COEFFICIENT_SCHEMA)
    )
    return (
        coefficients.unionByName(_correlate_in_slabs(df.where(is_oversized)))
        if oversized_days
        else coefficients
    )


def _correlate_day(day: pa.Table) -> pa.Table:
    outcomes, results = day["outcome"].to_numpy(), []
    for feature, values in enumerate(
        pc.list_flatten(day["values"]).to_numpy().reshape(len(day), -1).T
    ):
        has_value = ~np.isnan(values)
        value_ranks = _centred_ranks(values[has_value])
        outcome_ranks = _centred_ranks(outcomes[has_value])
        denominator = np.sqrt(
            np.sum(value_ranks * value_ranks) * np.sum(outcome_ranks * outcome_ranks)
        )
        coefficient = (
            np.sum(value_ranks * outcome_ranks) / denominator if denominator else None
        )
        results.append(
            {"feature": feature, "pairs": len(value_ranks), "coefficient": coefficient}
        )
    return pa.Table.from_pylist(results, COEFFICIENT_SCHEMA)


def _centred_ranks(values: np.ndarray) -> np.ndarray:
    _, inverse_indices, tie_counts = np.unique(
        values, return_inverse=True, return_counts=True
    )
    return (np.cumsum(tie_counts) - (tie_counts + len(values)) / 2)[inverse_indices]


def _correlate_in_slabs(df: DataFrame) -> DataFrame:
    ranked = pairs = df.select(
        *BAR_KEY, "outcome", F.posexplode("values").alias("feature", "value")
    ).dropna()
    for column in ("value", "outcome"):
        ranked = balanced_join(
            ranked,
            _mean_ranks(pairs, column),
            ["feature", "trade_date", column],
            "symbol",
        )
        ranked = ranked.drop(column).withColumnRenamed("rank", column)
    spearman = F.try_divide(
        F.covar_pop("value", "outcome"), F.stddev_pop("value") * F.stddev_pop("outcome")
    )
    # Merging partial aggregates can give a constant column a standard deviation slightly above zero.
    has_variance = (F.min("value") < F.max("value")) & (
        F.min("outcome") < F.max("outcome")
    )
    grouped = ranked.groupBy("feature", "trade_date")
    return grouped.agg(
        F.count("*").alias("pairs"), F.when(has_variance, spearman).alias("coefficient")
    ).drop("trade_date")


def _mean_ranks(pairs: DataFrame, column: str) -> DataFrame:
    """Compute the average `rank` per feature and day from distributed running counts, so no task sorts a whole day."""
    group_keys = ["feature", "trade_date"]
    tie_counts = with_running_totals(
        pairs.groupBy(*group_keys, column).agg(F.count("*").alias("ties")),
        group_keys,
        [column],
        ["ties"],
    )
    return tie_counts.select(
        *group_keys,
        column,
        (F.col("ties_so_far") - (F.col("ties") - 1) / 2).alias("rank"),
    )
