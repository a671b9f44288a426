"""Schemas and readers for the input tables, each stored at `<folder>/<name>.parquet`."""

import hashlib
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from tapeloom.sources.folders import list_files, glob_paths

SCHEMAS = {
    "listings": "symbol string, aliases array<string>, has_options boolean, sector string, industry string",
    "bar_history": """
        bar_id bigint, symbol string, trade_date date,
        open_price double, high_price double, low_price double, close_price double, volume bigint""",
    "vendor_bars": """
        row_id bigint, run_date date, ticker string, date_text string,
        open_price double, high_price double, low_price double, close_price double, volume bigint""",
    "option_legs": """
        leg_id bigint, symbol string, trade_date date, instrument string, option_type string,
        strike double, expiry_date date, open_interest bigint, volume bigint""",
    "option_chains": "response_id bigint, run_date date, symbol string, http_status int, payload string",
    "eod_archives": "file_name string, zip_bytes binary",
    "news_responses": """
        response_id bigint, run_at timestamp, provider_rank int, ticker string, http_status int, payload string""",
    "headlines": """
        article_id bigint, provider_rank int, ticker string, title string, published timestamp,
        received_at timestamp, country string, lang string, category string""",
    "headline_labels": "label_id bigint, labelled_on date, title string, tone string",
    "entity_labels": "label_id bigint, labelled_on date, title string, symbol string, tone string",
    "model_weights": "token string, w_negative double, w_neutral double, w_positive double",
    "topic_phrases": "phrase string, topic string",
}

# Schemas of externally maintained history tables that can be imported.
NEWS_HISTORY_SCHEMA = (
    "line_no bigint, date_label string, sentiment double, title string"
)
FRONT_EXPIRY_HISTORY_SCHEMA = """
    symbol string, trade_date date, expiry_text string, put_contracts bigint, call_contracts bigint, pcr_ratio double"""


class InputError(ValueError):
    """Raised when an input table is missing or lacks a required column."""


@dataclass(frozen=True)
class LandingTable:
    """An input table at `path` that grows as files land. `rows` is all its data; `files` maps fingerprints to paths.

    A fingerprint changes when its file is replaced. Passing this instead of a DataFrame lets a job skip files
    that it has already processed.
    """

    path: str
    files: Mapping[str, str]
    rows: DataFrame

    def read(self, fingerprints: Collection[str]) -> DataFrame:
        """Read only the files with the given `fingerprints`."""
        if not fingerprints:
            return self.rows.limit(0)
        reader = self.rows.sparkSession.read.schema(self.rows.schema).option(
            "basePath", self.path
        )
        return reader.parquet(
            *sorted(self.files[fingerprint] for fingerprint in fingerprints)
        )

    def version(self) -> str:
        """Return a hash that changes whenever a file is added, removed or replaced."""
        return _fingerprint(sorted(self.files))


InputSource = DataFrame | LandingTable


def rows_of(source: InputSource) -> DataFrame:
    """Return all rows of an input source as a DataFrame."""
    return source.rows if isinstance(source, LandingTable) else source


@dataclass(frozen=True)
class InputTables:
    """Reader for the input tables under `folder`."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema. No file is opened until a query runs."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def checked(self, name: str) -> DataFrame:
        """Like `read`, but first validate that every declared column exists, ignoring case.

        The Parquet reader fills missing columns with nulls. Jobs use this method to avoid persisting such rows.
        """
        return read_with_schema(self.spark, name, self.path(name), SCHEMAS[name])

    def landing(self, name: str) -> LandingTable:
        """Like `checked`, but include the file listing. Listing runs first so no unread file is marked as processed."""
        files = {
            _fingerprint(file): file.path
            for file in list_files(self.spark, self.path(name))
            if not file.is_hidden
        }
        return LandingTable(self.path(name), files, self.checked(name))

    def stream(self, name: str) -> DataFrame:
        """Read a table as a file stream with its declared schema."""
        # A file stream requires a folder or a glob. The braces make the path a glob, so a single file also works.
        return self.spark.readStream.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{{{name}.parquet}}"
        )


def read_with_schema(
    spark: SparkSession, name: str, path: str, schema: str
) -> DataFrame:
    """Read the `schema` columns from the Parquet table at `path`, ignoring case. `name` is used in error messages."""
    if not glob_paths(spark, path):
        raise InputError(f"The table {name} is missing: nothing at {path}")
    expected_schema = StructType.fromDDL(schema)
    stored_names = {
        column.lower(): column for column in spark.read.parquet(path).columns
    }
    missing_columns = [
        column for column in expected_schema.names if column not in stored_names
    ]
    if missing_columns:
        raise InputError(
            f"The table {name} at {path} lacks the columns {', '.join(missing_columns)}"
        )
    read_schema = StructType(
        [
            StructField(stored_names[field.name], field.dataType)
            for field in expected_schema
        ]
    )
    return spark.read.schema(read_schema).parquet(path).toDF(*expected_schema.names)


def _fingerprint(parts: Collection) -> str:
    return hashlib.blake2b(repr(tuple(parts)).encode(), digest_size=8).hexdigest()
