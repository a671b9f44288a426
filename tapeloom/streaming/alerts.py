"""Alerts on changes to a symbol's RSI label, using one state row per symbol.

State is stored in a table rather than in `applyInPandasWithState`. That operator allows no upstream aggregation,
so a single task would receive all raw rows of a hot symbol. It also costs one Python call per symbol.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapeloom.functions.signals import classify_rsi
from tapeloom.functions.windows import symbol_date_window
from tapeloom.operators.bars import select_closes, stored_bars
from tapeloom.operators.loads import extend_series
from tapeloom.operators.recurrences import Lag, Rsi
from tapeloom.operators.scan import resume_scan
from tapeloom.streaming.store import StreamStore
from tapeloom.workspace import cached


def start_rsi_alerts(history: DataFrame, store: StreamStore) -> StreamingQuery:
    """Append an alert for each bar whose label differs from the previous bar's. Complete days must arrive in order.

    Alerts are written before the state is updated, so a retried batch either finds them already stored or is a no-op.
    """
    state_table = store.rsi_memory()

    def process_batch(batch_df: DataFrame) -> None:
        with cached(
            _get_label_changes_and_last_bars(
                select_closes(stored_bars(batch_df)).dropna(), state_table.read()
            )
        ) as bars:
            store.rsi_alerts().insert_new(bars.where("is_alert"))
            state_table.replace(bars.where("is_last"))

    return store.each_batch("rsi_alerts", history, process_batch)


def _get_label_changes_and_last_bars(bars: DataFrame, state_df: DataFrame) -> DataFrame:
    """Resume each symbol's RSI over the `bars` newer than its state. Return label changes and each symbol's last bar."""
    series = extend_series(state_df, bars).withColumn(
        "is_last", F.lead("trade_date").over(symbol_date_window()).isNull()
    )
    rsi_df = resume_scan(series, F.col("is_last"), Rsi(), Lag("rsi", "previous_rsi"))
    labels = {
        "previous_label": classify_rsi(F.col("previous_rsi"))["label"],
        "label": classify_rsi(F.col("rsi"))["label"],
    }
    is_alert = F.col("is_new") & (F.col("label") != F.col("previous_label"))
    labelled_df = rsi_df.withColumns(labels).withColumn("is_alert", is_alert)
    return labelled_df.where(F.col("is_alert") | F.col("is_last"))
