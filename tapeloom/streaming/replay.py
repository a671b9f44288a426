"""Replay archived inputs to a stream in arrival order, to backfill a store or test a job."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapeloom.functions.times import utc_day
from tapeloom.sources.inputs import InputTables
from tapeloom.workspace import new_temp_path

# The arrival column of each input table, and the subset of those columns that are timestamps.
ARRIVAL_COLUMNS = {
    "bar_history": "trade_date",
    "vendor_bars": "run_date",
    "option_legs": "trade_date",
    "option_chains": "run_date",
    "news_responses": "run_at",
    "headlines": "received_at",
}
TIMESTAMP_COLUMNS = {"run_at", "received_at"}

NUM_DELIVERIES = 2


def replay(
    archive: InputTables,
    table_names: Sequence[str],
    num_deliveries: int = NUM_DELIVERIES,
) -> Iterator[InputTables]:
    """Copy the tables to a landing directory in `num_deliveries` ranges of whole days, yielding it after each.

    Run the stream once per delivery. It then resumes from its checkpoint, just as a scheduled job does.
    """
    landing = InputTables(archive.spark, new_temp_path(archive.spark, "landing"))
    filters_per_table = [
        _build_date_range_filters(archive, table_name, num_deliveries)
        for table_name in table_names
    ]
    for delivery_filters in zip(*filters_per_table):
        for table_name, date_filter in zip(table_names, delivery_filters):
            archive.read(table_name).filter(date_filter).write.mode("append").parquet(
                landing.path(table_name)
            )
        yield landing


def _build_date_range_filters(
    archive: InputTables, table_name: str, num_deliveries: int
) -> list[Column]:
    arrival_col = F.col(ARRIVAL_COLUMNS[table_name])
    epoch_day = F.unix_date(
        utc_day(arrival_col)
        if ARRIVAL_COLUMNS[table_name] in TIMESTAMP_COLUMNS
        else arrival_col
    )
    first_day, last_day = (
        archive.read(table_name)
        .agg(F.min(epoch_day), F.max(epoch_day))
        .fillna(0)
        .first()
    )
    bounds = [
        first_day + (last_day + 1 - first_day) * step // num_deliveries
        for step in range(num_deliveries + 1)
    ]
    return [(epoch_day >= start) & (epoch_day < end) for start, end in pairwise(bounds)]
