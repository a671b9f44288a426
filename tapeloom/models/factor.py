"""The dominant common factor of daily returns."""

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeloom.functions.numbers import EPSILON
from tapeloom.workspace import materialize

# Up to this many days, the day-by-day Gramian matrix is computed in one pass. Longer calendars use iterative SVD.
ONE_PASS_DAYS = 2_000


def compute_factor_loadings(returns: DataFrame, min_returns: int = 60) -> DataFrame:
    """Compute each symbol's entry in the leading singular vector of standardised returns, filling missing days with 0.

    There are far more symbols than trading days, so symbols form the rows of the distributed matrix. Only
    per-day aggregates, whose size is independent of the number of symbols, are collected to the driver.
    """
    series = materialize(_standardised_series(returns, min_returns), "series")
    trading_days = series.select(F.explode(F.map_keys("scores")).alias("day"))
    days = trading_days.agg(F.sort_array(F.collect_set("day"))).first()[0]
    if not days:
        return series.select("symbol", "return_count", F.lit(0.0).alias("loading"))
    zeros_by_day = F.map_from_arrays(
        F.lit(np.array(days, np.int32)), F.array_repeat(F.lit(0.0), len(days))
    )
    filled_scores = F.map_zip_with(
        zeros_by_day, "scores", lambda day, zero, score: F.coalesce(score, zero)
    )
    dense_series = series.withColumn("scores", F.map_values(filled_scores))
    products = F.zip_with(
        "scores",
        F.lit(_daily_factor(dense_series, len(days))),
        lambda score, factor: score * factor,
    )
    exposure = F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
    exposures = dense_series.select("symbol", "return_count", exposure.alias("loading"))
    l2_norm = F.sqrt(F.sum(F.col("loading") ** 2))
    signed_norm = exposures.agg(
        F.when(F.sum("loading") < 0, -l2_norm).otherwise(l2_norm)
    ).scalar()
    return exposures.withColumn("loading", F.col("loading") / signed_norm)


def _daily_factor(dense_series: DataFrame, days: int) -> np.ndarray:
    vectors = MLUtils.convertVectorColumnsFromML(
        dense_series.select(array_to_vector("scores").alias("scores"))
    )
    matrix = RowMatrix(vectors, numCols=days)
    if days > ONE_PASS_DAYS:
        return matrix.computeSVD(1).V.toArray()[:, 0]
    return np.linalg.eigh(matrix.computeGramianMatrix().toArray())[1][:, -1]


def _standardised_series(returns: DataFrame, min_returns: int) -> DataFrame:
    series = returns.groupBy("symbol").agg(
        F.count("*").alias("return_count"),
        F.avg("daily_return").alias("mean"),
        F.stddev_samp("daily_return").alias("spread"),
        F.map_from_entries(
            F.collect_list(F.struct(F.unix_date("trade_date"), "daily_return"))
        ).alias("returns"),
    )
    z_scores = F.transform_values(
        "returns", lambda day, value: (value - F.col("mean")) / F.col("spread")
    )
    valid_series = series.filter(
        (F.col("return_count") >= min_returns) & (F.col("spread") > EPSILON)
    )
    return valid_series.select("symbol", "return_count", z_scores.alias("scores"))
