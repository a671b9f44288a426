"""A pandas reference parser for the zipped end-of-day reports."""

import io
import zipfile
from datetime import date, datetime
from functools import cache
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.build import REPORT_HEADER, make_arrow_table

LINES_SCHEMA = "file_name string, trade_date date, symbol string, option_type string, expiry_date date, volume bigint"
FAULTS_SCHEMA = "file_name string, fault string"


def read_dated_archives(data_dir: str) -> list[tuple]:
    """Return (file name, trade date, content) for each archive with a valid file name."""
    archives = pq.read_table(Path(data_dir, "eod_archives.parquet")).to_pylist()
    dated = [
        (
            row["file_name"],
            _parse_date(row["file_name"].split("_")[6], "%Y%m%d"),
            row["zip_bytes"],
        )
        for row in archives
    ]
    return [
        (name, trade_date, content)
        for name, trade_date, content in dated
        if trade_date and name.endswith(".zip")
    ]


def report_lines(data_dir: str) -> pa.Table:
    """Return the report lines from all valid archives."""
    return unpacked(data_dir)["report_lines"]


@cache
def unpacked(data_dir: str) -> dict[str, pa.Table]:
    """Parse the archives into a `report_lines` table, recording those that fail in `report_faults`."""
    lines, faults = [], []
    for name, trade_date, content in read_dated_archives(data_dir):
        try:
            archive = zipfile.ZipFile(io.BytesIO(content))
            members = [
                pd.read_csv(archive.open(member), dtype=str, na_filter=False)
                for member in archive.namelist()
            ]
            report_df = pd.concat(
                member[REPORT_HEADER.split(",")] for member in members
            )
        except (zipfile.BadZipFile, KeyError) as error:
            faults.append(
                (
                    name,
                    "missing_column" if isinstance(error, KeyError) else "unreadable",
                )
            )
            continue
        for symbol, side, expiry, raw_volume in report_df.itertuples(index=False):
            volume = int(raw_volume) if raw_volume.isdigit() else None
            lines.append(
                (
                    name,
                    trade_date,
                    symbol or None,
                    side or None,
                    _parse_date(expiry, "%Y-%m-%d"),
                    volume,
                )
            )
    return {
        "report_lines": make_arrow_table(LINES_SCHEMA, lines),
        "report_faults": make_arrow_table(FAULTS_SCHEMA, faults),
    }


def _parse_date(text: str, date_format: str) -> date | None:
    try:
        return datetime.strptime(text, date_format).date()
    except ValueError:
        return None
