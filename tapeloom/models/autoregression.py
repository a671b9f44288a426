"""Per-symbol autoregressive models, solved from aggregated moments entirely in the JVM."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeloom.functions.numbers import EPSILON
from tapeloom.functions.windows import symbol_date_window

# A lag is treated as collinear if the earlier lags leave less than this fraction of its variance unexplained.
COLLINEARITY_TOLERANCE = 1e-12


def fit_autoregressions(
    returns: DataFrame, order: int = 3, min_observations: int = 60
) -> DataFrame:
    """Fit a least-squares AR(`order`) model to each symbol's returns and predict the next return.

    Symbols with no unique solution, such as those with flat prices, are dropped.
    """
    lags = range(1, order + 1)
    moments = _compute_moments(returns, order).filter(
        F.col("observation_count") >= min_observations
    )
    solved = _gauss_jordan_eliminate(moments, order)
    coefficients = {lag: F.col(f"cov_{lag}_0") for lag in lags}
    intercept = F.col("mean_0") - sum(
        coefficients[lag] * F.col(f"mean_{lag}") for lag in lags
    )
    return solved.select(
        "symbol",
        "observation_count",
        intercept.alias("intercept"),
        *[coefficients[lag].alias(f"coef_{lag}") for lag in lags],
        F.sqrt(F.greatest("cov_0_0", F.lit(0.0))).alias("rmse"),
        (
            intercept
            + sum(coefficients[lag] * F.col(f"last_{lag - 1}") for lag in lags)
        ).alias("next_return"),
    )


def _compute_moments(returns: DataFrame, order: int) -> DataFrame:
    """Compute per-symbol means, latest values and covariances of the return (index 0) and its lags."""
    indices = range(order + 1)
    lagged = returns.withColumns(
        {
            f"lag_{i}": F.lag("daily_return", i).over(symbol_date_window())
            for i in indices
        }
    )
    return (
        lagged.filter(F.col(f"lag_{order}").isNotNull())
        .groupBy("symbol")
        .agg(
            F.count("*").alias("observation_count"),
            *[F.avg(f"lag_{i}").alias(f"mean_{i}") for i in indices],
            *[F.max_by(f"lag_{i}", "trade_date").alias(f"last_{i}") for i in indices],
            *[
                F.covar_pop(*sorted([f"lag_{i}", f"lag_{j}"])).alias(f"cov_{i}_{j}")
                for i in indices
                for j in indices
            ],
        )
    )


def _gauss_jordan_eliminate(moments: DataFrame, order: int) -> DataFrame:
    """Apply Gauss-Jordan elimination to the lags.

    Afterwards, column 0 of the matrix holds the residual variance in row 0 and the coefficients in the other rows.
    """
    indices = range(order + 1)
    solved = moments.withColumns(
        {f"variance_{lag}": F.col(f"cov_{lag}_{lag}") for lag in indices[1:]}
    )
    for lag in indices[1:]:
        pivot = F.col(f"cov_{lag}_{lag}")
        updates = {f"pivot_{lag}": pivot}
        for j in (0, *indices[lag + 1 :]):
            scaled = F.try_divide(F.col(f"cov_{lag}_{j}"), pivot)
            for i in indices:
                updates[f"cov_{i}_{j}"] = (
                    scaled
                    if i == lag
                    else F.col(f"cov_{i}_{j}") - F.col(f"cov_{i}_{lag}") * scaled
                )
        solved = solved.withColumns(updates)
    independence_checks = [
        F.col(f"pivot_{lag}")
        > COLLINEARITY_TOLERANCE * F.col(f"variance_{lag}") + EPSILON**2
        for lag in indices[1:]
    ]
    return solved.filter(reduce(and_, independence_checks))
