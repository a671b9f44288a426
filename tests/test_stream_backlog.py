"""Tests for symbols added to or removed from the listings between stream runs."""

from dataclasses import replace

import pyarrow.compute as pc
import pytest

from tapeloom.plans.streams import stream_backlog
from tapeloom.sources.inputs import InputTables
from tapeloom.streaming import backlog
from tapeloom.streaming.backlog import summarize_backlog
from tapeloom.streaming.options import start_running_pcr
from tests.support import build
from tests.support.build import day, append_input_file, values
from tests.support.stops import stopped_at

SOURCE_TABLES_BY_STREAM = {
    "bar_features": "vendor_bars",
    "latest_bars": "vendor_bars",
    "strike_pcr": "option_chains",
    "running_pcr": "option_legs",
}


def make_put_line(row_id: int, symbol: str, day_offset: int, contracts: int) -> tuple:
    return row_id, symbol, day(day_offset), "OPTSTK", "PE", None, None, contracts


@pytest.fixture
def run_totals(spark, store, tmp_path):
    """Return a callable that updates the running PCR from all input in `tmp_path`, given the listed symbols."""
    legs_df = InputTables(spark, str(tmp_path)).stream("option_legs")
    return lambda *symbols: start_running_pcr(
        legs_df, build.make_listings(spark, *symbols), store
    ).awaitTermination()


@pytest.mark.parametrize("after_write", [False, True])
def test_relisted_symbol_keeps_totals_and_replays_backlog_after_failure(
    store, tmp_path, run_totals, after_write
):
    append_input_file(tmp_path, "option_legs", [make_put_line(1, "A", 0, 10)])
    run_totals("A")
    append_input_file(
        tmp_path,
        "option_legs",
        [make_put_line(2, "A", 0, 5), make_put_line(3, "A", 1, 7)],
    )
    run_totals("B")
    assert values(store.running_pcr().read(), "trade_date", "put_contracts") == [
        (day(0), 10)
    ]
    assert values(summarize_backlog(store), "symbol", "waiting_days", "last_date") == [
        ("A", 2, day(1))
    ]

    with stopped_at(store.running_pcr(), after_write):
        run_totals("A")
    run_totals("A")
    assert values(store.running_pcr().read(), "trade_date", "put_contracts") == [
        (day(0), 15),
        (day(1), 7),
    ]
    assert summarize_backlog(store).isEmpty()


def test_backlog_is_not_read_when_listings_are_unchanged(
    store, tmp_path, run_totals, monkeypatch
):
    append_input_file(tmp_path, "option_legs", [make_put_line(1, "B", 0, 10)])
    run_totals("A")
    run_totals("A")
    monkeypatch.delattr(backlog, "balanced_join")
    run_totals("A")
    assert values(summarize_backlog(store), "symbol") == ["B"]
