"""Builders for small test inputs. All companies, prices and headlines are synthetic."""

import io
import json
import uuid
import zipfile
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapeloom.sources.inputs import SCHEMAS

REPORT_HEADER = "TckrSymb,OptnTp,XpryDt,TtlTradgVol"


def day(number: int) -> date:
    """Return the date `number` days after Monday, 6 January 2025."""
    return date(2025, 1, 6) + timedelta(days=number)


def utc_timestamp(number: int, hours: float = 0, seconds: float = 0) -> datetime:
    """Return a UTC timestamp offset from midnight on `day(number)`."""
    return datetime(2025, 1, 6, tzinfo=timezone.utc) + timedelta(
        days=number, hours=hours, seconds=seconds
    )


def make_arrow_table(schema: str, rows: list) -> pa.Table:
    """Build an Arrow table from tuples or dicts. `schema` is DDL or an input table name. Missing fields are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Build a DataFrame using `make_arrow_table`."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def append_input_file(data_dir: Path, name: str, rows: list | pa.Table) -> None:
    """Append `rows` to the input table `name` as a new Parquet file."""
    path = data_dir / f"{name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        rows if isinstance(rows, pa.Table) else make_arrow_table(name, rows),
        path / f"{uuid.uuid4().hex}.parquet",
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect `columns` as sorted tuples, or as scalars for a single column. Timestamps are in UTC."""
    table = df.select(*columns).orderBy(*columns).toArrow()
    return (
        table[0].to_pylist()
        if len(columns) == 1
        else [tuple(row.values()) for row in table.to_pylist()]
    )


def make_listings(spark: SparkSession, *symbols: str) -> DataFrame:
    """Build listings that have options, using each symbol as its own company name."""
    return make_df(
        spark,
        "listings",
        [(symbol, [symbol], True, "Sector", "Industry") for symbol in symbols],
    )


def make_history_rows(symbol: str, closes: list, first_id: int = 0) -> list[tuple]:
    """Build one historical bar per close price, on consecutive days from day 0."""
    return [
        (
            first_id + offset,
            symbol,
            day(offset),
            close,
            close and close + 1,
            close and close - 1,
            close,
            100,
        )
        for offset, close in enumerate(closes)
    ]


def make_download_row(
    row_id: int, run_day: int, symbol: str, bar_day: int, close: float
) -> tuple:
    """Build one downloaded vendor bar."""
    return (
        row_id,
        day(run_day),
        f"{symbol}.NS",
        day(bar_day).isoformat(),
        close,
        close + 1,
        close - 1,
        close,
        100,
    )


def make_chain_payload(
    open_interest_by_strike: dict, expiry: str = "30-Jan-2025"
) -> str:
    """Build an option chain payload from {strike: (puts, calls)}. Volume equals open interest; None omits a side."""
    items = []
    for strike, sides in open_interest_by_strike.items():
        legs = {
            side: {
                "strikePrice": strike,
                "expiryDate": expiry,
                "openInterest": quantity,
                "totalTradedVolume": quantity,
            }
            for side, quantity in zip(("PE", "CE"), sides)
            if quantity is not None
        }
        items.append({"expiryDate": expiry, **legs})
    return json.dumps({"records": {"expiryDates": [expiry], "data": items}})


def make_chain_responses(
    spark: SparkSession, *snapshots: tuple[int, str, int, int]
) -> DataFrame:
    """Build option chain responses from (response_id, symbol, day, puts), each with a call open interest of 10."""
    rows = [
        (response_id, day(offset), symbol, 200, make_chain_payload({1: (puts, 10)}))
        for response_id, symbol, offset, puts in snapshots
    ]
    return make_df(spark, "option_chains", rows)


def make_company_feed_payload(*articles: tuple[str, datetime]) -> str:
    """Build a company feed payload from (title, published) pairs."""
    return json.dumps(
        [
            {"headline": title, "datetime": int(published.timestamp())}
            for title, published in articles
        ]
    )


def archive_name(number: int, series: str = "00001") -> str:
    """Return the report archive's file name for `day(number)`."""
    return f"DayReport_XQ_FO_0_0_0_{day(number):%Y%m%d}_F_{series}.csv.zip"


def make_zip(*members: str, compression: int = zipfile.ZIP_DEFLATED) -> bytes:
    """Build an in-memory ZIP archive with one file per CSV string."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for i, text in enumerate(members):
            archive.writestr(f"part{i}.csv", text)
    return buffer.getvalue()
