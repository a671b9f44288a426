"""Check that an import loads or reports every file and line. All files, including malformed ones, are synthetic."""

import csv
import io
from datetime import date

import pyarrow as pa
import pytest
from hypothesis import settings

from tapeloom.jobs import prices
from tapeloom.sources.folders import read_files
from tests.support import build
from tests.support.build import REPORT_HEADER, archive_name, day, values, make_zip
from tests.support.meters import metered

DATE_FORMATS = ["yyyy-MM-dd", "dd-MM-yyyy", "MM-dd-yyyy", "d MMM yyyy"]


def bars(*dates: str) -> bytes:
    lines = (
        date_text and f"{date_text},1,1,1,{close},7"
        for close, date_text in enumerate(dates, 1)
    )
    return "\n".join(["Date,Open,High,Low,Close,Volume", *lines, ""]).encode()


def import_folder(store, folder, files: dict[str, bytes], formats: list[str]) -> None:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    prices.import_files(str(folder), store, formats)


def test_every_file_is_fully_imported_or_reported(store, tmp_path):
    files = {
        "UPPER.CSV": bars(
            "2025-01-06", "2025-01-07 00:00:00", "soon", "", "2025-01-07T09:15:00"
        ),
        "deep/_HIDDEN.csv": bars("2025-01-06"),
        "QUOTE.csv": bars("2025-01-06", '"2025-01-07', "2025-01-08"),
        "QUOTES.csv": bars('"2025-01-06', "2025-01-07", '"2025-01-08', "2025-01-09"),
        "CLOSED.csv": bars('"2025-01-06"'),
        "DAYFIRST.csv": bars("02-01-2025"),
        "BOOK.xlsx": b"a workbook",
        "_SUCCESS": b"",
    }
    import_folder(store, tmp_path / "files", files, DATE_FORMATS[:1])
    count_columns = ["line_count", "bar_count", "superseded_lines", "rejected_lines"]
    assert values(
        store.bar_file_accounts().read(),
        "symbol",
        "status",
        *count_columns,
        "last_date",
        "last_close",
    ) == [
        ("BOOK", "not_csv", 0, 0, 0, 0, None, None),
        ("CLOSED", "imported", 1, 1, 0, 0, day(0), 1.0),
        ("DAYFIRST", "no_valid_date", 1, 0, 0, 1, None, None),
        ("QUOTE", "unreadable", 3, 0, 0, 3, None, None),
        ("QUOTES", "unreadable", 4, 0, 0, 4, None, None),
        ("UPPER", "imported", 5, 2, 1, 2, day(1), 5.0),
        ("_HIDDEN", "imported", 1, 1, 0, 0, day(0), 1.0),
    ]
    assert values(store.skipped_bar_files().read(), "symbol") == [
        "BOOK",
        "DAYFIRST",
        "QUOTE",
        "QUOTES",
    ]
    assert values(store.rejected_bar_lines().read(), "symbol", "date_text") == [
        ("UPPER", "soon")
    ]
    assert values(store.imported_bars().read(), "symbol") == [
        "CLOSED",
        *["UPPER"] * 3,
        "_HIDDEN",
    ]


def test_date_format_is_inferred_per_file(store, tmp_path):
    files = {
        "DAY.csv": bars("01-02-2025", "13-02-2025", "99-99-9999"),
        "MONTH.csv": bars("01-02-2025", "02-13-2025", "n/a"),
        "MIXED.csv": bars("2025-03-01", "4 Mar 2025"),
    }
    import_folder(store, tmp_path / "files", files, DATE_FORMATS)
    assert values(
        store.bar_file_accounts().read(),
        "symbol",
        "date_format",
        "first_date",
        "last_date",
    ) == [
        ("DAY", "dd-MM-yyyy", date(2025, 2, 1), date(2025, 2, 13)),
        ("MIXED", None, date(2025, 3, 1), date(2025, 3, 4)),
        ("MONTH", "MM-dd-yyyy", date(2025, 1, 2), date(2025, 2, 13)),
    ]


def test_listing_many_subfolders_uses_bounded_task_count(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    for i in range(file_count := 40 + 4 * cores):
        (tmp_path / f"symbol=S{i}").mkdir()
        (tmp_path / f"symbol=S{i}" / "bars.csv").write_bytes(bars("2025-01-06"))
    with metered(spark) as metrics:
        files = read_files(spark, str(tmp_path), recursive=True)
    assert 0 < metrics.tasks <= 2 * cores
    assert files.count() == file_count
