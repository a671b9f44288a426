"""Forecasting models pooled across all symbols, with a time-based train/test split.

To avoid look-ahead bias, features use no data dated after their bar, and a training example's target must be known
before the test period starts.
"""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeloom.functions.windows import trailing_window, so_far, symbol_date_window
from tapeloom.operators.bars import BAR_KEY, select_closes, with_traded_return
from tapeloom.workspace import materialize

# Minimum number of preceding bars required for an example.
WARM_UP_BARS = 20

# Returns used as features are clipped to this magnitude. Larger ones are mostly unadjusted splits and bad prints.
MAX_ABS_RETURN = 0.15

# Added to a volatility before dividing by it or taking its logarithm, because flat prices have zero volatility.
VOLATILITY_EPSILON = 1e-3

# A small L2 penalty keeps the fit well defined when features are constant or collinear.
RIDGE_PENALTY = 1e-6

# Partial sums are merged in nondeterministic order, so predictions are rounded to keep reruns reproducible.
DECIMALS = 8


def next_day_direction(bars: DataFrame, test_from: date) -> DataFrame:
    """Predict the probability of a higher next close for each bar from `test_from` on, using logistic regression."""
    window = symbol_date_window()
    clipped_return = F.col("move")
    scale = _rolling_mean_abs_return(WARM_UP_BARS)
    recent_returns = [
        clipped_return,
        F.lag(clipped_return).over(window),
        F.lag(clipped_return, 2).over(window),
    ]
    rolling_means = [
        F.avg(clipped_return).over(trailing_window(window, size))
        for size in (5, WARM_UP_BARS)
    ]
    went_up = F.lead("close_price").over(window) > F.col("close_price")
    examples = _build_examples(
        bars,
        horizon=1,
        features=[value / scale for value in recent_returns + rolling_means]
        + [F.signum(clipped_return)],
        target=went_up.cast("double"),
        shown={"went_up": went_up},
    )
    return _fit_and_predict(
        examples, "binomial", test_from, untrained=F.lit(0.5)
    ).select(
        *BAR_KEY, "went_up", F.round("prediction", DECIMALS).alias("up_probability")
    )


def next_volatility(bars: DataFrame, test_from: date, horizon: int = 5) -> DataFrame:
    """Forecast the volatility of the next `horizon` returns for each bar from `test_from` on.

    Log volatility is regressed on past log volatility over short, medium and long lookback windows, following Corsi,
    "A Simple Approximate Long-Memory Model of Realized Volatility" (2009).
    """
    window = symbol_date_window()
    past_volatility = F.stddev_samp("daily_return").over(
        trailing_window(window, horizon)
    )
    future_volatility = F.stddev_samp("daily_return").over(
        window.rowsBetween(1, horizon)
    )
    expanding_mean_abs_return = (
        F.avg(F.abs("move")).over(so_far(window)) + VOLATILITY_EPSILON
    )
    examples = _build_examples(
        bars,
        horizon,
        features=[
            F.log(volatility)
            for volatility in (
                *map(_rolling_mean_abs_return, (2, horizon, WARM_UP_BARS)),
                expanding_mean_abs_return,
            )
        ],
        target=F.log(future_volatility + VOLATILITY_EPSILON),
        shown={
            "past_volatility": past_volatility,
            "next_volatility": future_volatility,
        },
    )
    predictions = _fit_and_predict(
        examples,
        "gaussian",
        test_from,
        untrained=F.log(F.col("past_volatility") + VOLATILITY_EPSILON),
    )
    forecast = F.greatest(
        F.round(F.exp("prediction") - VOLATILITY_EPSILON, DECIMALS), F.lit(0.0)
    )
    return predictions.select(
        *BAR_KEY, "past_volatility", "next_volatility", forecast.alias("forecast")
    )


def _rolling_mean_abs_return(size: int) -> Column:
    return (
        F.avg(F.abs("move")).over(trailing_window(symbol_date_window(), size))
        + VOLATILITY_EPSILON
    )


def _build_examples(
    bars: DataFrame,
    horizon: int,
    features: list[Column],
    target: Column,
    shown: dict[str, Column],
) -> DataFrame:
    """Build features and targets for bars with enough preceding and following rows.

    The result is materialized because fitting scans it several times.
    """
    daily_return = F.col("daily_return")
    clipped_return = F.signum(daily_return) * F.least(
        F.abs(daily_return), F.lit(MAX_ABS_RETURN)
    )
    returns = with_traded_return(select_closes(bars)).withColumn("move", clipped_return)
    candidates = returns.select(
        *BAR_KEY,
        *[column.alias(name) for name, column in shown.items()],
        F.array(*features).alias("features"),
        target.alias("target"),
        F.row_number().over(symbol_date_window()).alias("bar_no"),
        F.lead("trade_date", horizon).over(symbol_date_window()).alias("known_on"),
    )
    examples = materialize(
        candidates.filter(
            (F.col("bar_no") > WARM_UP_BARS) & F.col("known_on").isNotNull()
        ),
        "examples",
    )
    return examples.withColumn("features", array_to_vector("features"))


def _fit_and_predict(
    examples: DataFrame, family: str, test_from: date, untrained: Column
) -> DataFrame:
    """Fit a GLM on the training set and return the test set with a `prediction` column.

    Falls back to `untrained` if the training set is empty or its target is constant.
    """
    train = examples.filter(F.col("known_on") < F.lit(test_from))
    test = examples.filter(F.col("trade_date") >= F.lit(test_from))
    if not train.agg(F.min("target") < F.max("target")).first()[0]:
        return test.withColumn("prediction", untrained)
    return (
        GeneralizedLinearRegression(
            family=family, labelCol="target", regParam=RIDGE_PENALTY
        )
        .fit(train)
        .transform(test)
    )
