"""Tests for the command-line interface."""

import shutil
from pathlib import Path

import pytest

from tapeloom.cli import COMPACTABLE_TABLES, main
from tapeloom.plans.catalog import QUERIES
from tapeloom.plans.common import clean_bars
from tapeloom.sources.table import Table
from tests.support.build import day, values
from tests.support.compare import assert_same_rows, run_reference_sql


def test_failed_job_is_recorded_and_completes_on_rerun(
    store, tiny_dir, tmp_path, capsys
):
    def copy_inputs(*names: str) -> None:
        for name in names:
            shutil.copy(Path(tiny_dir, f"{name}.parquet"), tmp_path)

    command = ["daily", "--input", str(tmp_path), "--output", store.folder]
    copy_inputs(
        "news_responses", "model_weights", "vendor_bars", "listings", "option_chains"
    )
    assert main(command) == 1
    news, bars, pcr = capsys.readouterr().out.splitlines()
    assert "dataset=bars status=failed row_count=None" in bars
    assert "status=ok" in news and "status=ok" in pcr

    copy_inputs("bar_history")
    assert main([*command, "--only", "bars"]) == 0
    (bars,) = capsys.readouterr().out.splitlines()
    assert f"row_count={len(run_reference_sql('refreshed_bars', tiny_dir))} " in bars

    assert main(command) == 0
    assert capsys.readouterr().out.splitlines() == [news, bars, pcr]


def test_stream_processes_backlog_and_its_table_can_be_compacted(store, tiny_dir):
    assert (
        main(["stream", "latest_bars", "--input", tiny_dir, "--output", store.folder])
        == 0
    )
    assert main(["compact", "latest_bars", "--store", store.folder]) == 0
    assert_same_rows(
        store.latest_bars().read(), run_reference_sql("stream_latest_bars", tiny_dir)
    )


def test_query_accepts_options_and_writes_result(spark, tiny_dir, tmp_path):
    output = str(tmp_path / "plan")
    options = [
        "--input",
        tiny_dir,
        "--today",
        "2030-01-02",
        "--output",
        output,
        "--format",
        "csv",
    ]
    assert main(["query", "bar_fetch_plan", *options]) == 0
    assert set(values(spark.read.csv(output, header=True), "fetch_to")) == {
        "2030-01-02"
    }


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["feed_overlap", "--store", "x"], "takes no --store"),
        (["score_headlines_pretrained"], "needs --model-dir"),
    ],
)
def test_query_fails_on_unsupported_or_missing_flags(arguments, complaint, capsys):
    with pytest.raises(SystemExit):
        main(["query", *arguments, "--input", "x"])
    assert complaint in capsys.readouterr().err


def test_missing_input_is_reported_in_one_line(spark, tmp_path, capsys):
    assert main(["query", "top_movers", "--input", str(tmp_path)]) == 1
    assert "bar_history.parquet" in capsys.readouterr().err.splitlines()[0]


def test_import_bars_builds_history_from_csv_exports(spark, tmp_path):
    header = "DATE,Rsi.1,Close,open,High,Low,Volume\n"
    csv_dir = tmp_path / "sheets"
    csv_dir.mkdir()
    (csv_dir / "A&B +1.csv").write_text(
        f"{header}2025-01-06 00:00:00,50,1,1,1,1,7\n2025-01-06,50,2,1,1,1,8.0\n"
    )
    (csv_dir / "C.NS.csv").write_text(
        f"{header}2025-01-07,,n/a,1,1,1,\nundated,,3,1,1,1,9\n"
    )
    assert main(["import-bars", str(csv_dir), "--input", str(tmp_path)]) == 0
    bars = values(
        clean_bars(spark, str(tmp_path)),
        "symbol",
        "trade_date",
        "close_price",
        "volume",
    )
    assert bars == [("A&B +1", day(0), 2.0, 8), ("C", day(1), None, None)]
    assert main(["import-bars", str(csv_dir), "--input", str(tmp_path)]) == 1


def test_every_query_is_listed(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


@pytest.mark.parametrize("name", COMPACTABLE_TABLES)
def test_every_compactable_name_is_a_table(store, name):
    assert isinstance(getattr(store, name)(), Table)
