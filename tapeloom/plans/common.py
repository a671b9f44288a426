"""Input readers and helpers shared by multiple queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tapeloom.models.token_weights import TokenWeightModel
from tapeloom.operators.bars import (
    BAR_COLUMNS,
    BAR_KEY,
    select_closes,
    stored_bars,
    traded_returns,
)
from tapeloom.operators.headlines import select_stories
from tapeloom.operators.sentiment import SentimentModel, symbol_sentiment
from tapeloom.sources.inputs import InputTables, InputSource
from tapeloom.streaming.store import StreamStore
from tapeloom.workspace import new_temp_path

# Default for the queries' `today` parameter. A fixed date keeps results reproducible.
DEFAULT_TODAY = date(2025, 5, 2)


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table by name."""
    return InputTables(spark, data_dir).read(table_name)


def read_inputs(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read the named input tables in the order given."""
    return [read(spark, data_dir, name) for name in table_names]


def read_validated_inputs(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read the named input tables for a job, raising an error if a table or column is missing."""
    return [InputTables(spark, data_dir).checked(name) for name in table_names]


def read_landed_inputs(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[InputSource]:
    """Like `read_validated_inputs`, for jobs with a ledger: every table except listings includes its source files."""
    inputs = InputTables(spark, data_dir)
    return [
        inputs.checked(name) if name == "listings" else inputs.landing(name)
        for name in table_names
    ]


def clean_bars(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return one bar per symbol and date, from the raw history or the loaded and corrected bars in `store_dir`."""
    if not store_dir:
        return stored_bars(read(spark, data_dir, "bar_history"))
    store = open_store(spark, store_dir)
    loaded = store.bar_features().read(missing_ok=store.bars().exists())
    corrected = store.bars().read()
    return (
        loaded.select(*BAR_COLUMNS)
        .join(corrected, BAR_KEY, "left_anti")
        .unionByName(corrected)
    )


def daily_returns(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute each symbol's returns between consecutive bars that have a price."""
    return traded_returns(select_closes(clean_bars(spark, data_dir, store_dir)))


def resolve_model(
    spark: SparkSession, data_dir: str, model: SentimentModel | None = None
) -> SentimentModel:
    """Return `model` if given, otherwise a token-weight model built from the `model_weights` input table."""
    return model or TokenWeightModel(read(spark, data_dir, "model_weights"))


def daily_company_sentiment(
    spark: SparkSession, data_dir: str, model: SentimentModel | None = None
) -> DataFrame:
    """Compute story counts and mean sentiment per company and day."""
    archive, listings = read_inputs(spark, data_dir, "headlines", "listings")
    return symbol_sentiment(
        select_stories(archive), listings, resolve_model(spark, data_dir, model)
    )


def open_store(spark: SparkSession, store_dir: str | None = None) -> StreamStore:
    """Open the store at `store_dir`, or a new store in the shared temporary directory."""
    return StreamStore(spark, store_dir or new_temp_path(spark, "store"))
