"""Daily pipeline: run the news, price and option jobs in order and report the status of each dataset."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeloom.jobs.news import refresh_news
from tapeloom.jobs.options import refresh_strike_history
from tapeloom.jobs.prices import refresh_features
from tapeloom.jobs.store import Store
from tapeloom.models.token_weights import TokenWeightModel
from tapeloom.operators.sentiment import SentimentModel
from tapeloom.sources.inputs import InputTables
from tapeloom.sources.table import Table

logger = logging.getLogger(__name__)

DATASETS = ("news", "bars", "pcr")


@dataclass(frozen=True)
class DailyStep:
    """A daily job, its target table and that table's date column."""

    run: Callable[[], object]
    table: Table
    day: str


def run_daily(
    inputs: InputTables,
    store: Store,
    datasets: Sequence[str] = DATASETS,
    model: SentimentModel | None = None,
) -> DataFrame:
    """Refresh `datasets` and return a summary row for each. A failed job is reported and does not stop later jobs.

    If no `model` is given, titles are scored with the token weights from the input tables.
    """
    read, landing = inputs.checked, inputs.landing

    def run_news() -> None:
        refresh_news(
            landing("news_responses"),
            model or TokenWeightModel(read("model_weights")),
            store,
        )

    def run_bars() -> None:
        refresh_features(
            landing("bar_history"), landing("vendor_bars"), read("listings"), store
        )

    def run_pcr() -> None:
        refresh_strike_history(landing("option_chains"), read("listings"), store)

    steps = {
        "news": DailyStep(run_news, store.news_sentiment(), "news_date"),
        "bars": DailyStep(run_bars, store.bar_features(), "trade_date"),
        "pcr": DailyStep(run_pcr, store.strike_pcr(), "trade_date"),
    }
    return reduce(
        DataFrame.union,
        [_run_step(name, steps[name]) for name in DATASETS if name in datasets],
    )


def _run_step(dataset: str, step: DailyStep) -> DataFrame:
    try:
        step.run()
        df, succeeded = step.table.read(), True
    except Exception:
        logger.exception("The %s job failed", dataset)
        df, succeeded = step.table.empty(), False
    symbol_count = (
        F.count_distinct("symbol")
        if "symbol" in df.columns
        else F.lit(None).cast("long")
    )
    metrics = {
        "row_count": F.count("*"),
        "symbol_count": symbol_count,
        "first_date": F.min(step.day),
        "last_date": F.max(step.day),
    }
    return df.agg(
        F.lit(DATASETS.index(dataset) + 1).alias("step_no"),
        F.lit(dataset).alias("dataset"),
        F.lit("ok" if succeeded else "failed").alias("status"),
        *[
            F.when(F.lit(succeeded), value).alias(name)
            for name, value in metrics.items()
        ],
    )
