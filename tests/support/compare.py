"""Helpers for comparing Spark results with DuckDB results and with each other."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tapeloom.plans.statements import load_statement
from tapeloom.sources.inputs import SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def run_reference_sql(name: str, data_dir: str, **tables: pa.Table) -> pa.Table:
    """Run the SQL statement `name` in DuckDB after registering any additional `tables`."""
    with connect(data_dir) as connection:
        for table_name, table in tables.items():
            connection.register(table_name, table)
        return connection.sql(load_statement(name)).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that schemas and rows match, ignoring row order. NaN never matches any value, including null."""
    actual, expected = _sort_table(actual), _sort_table(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\ninstead of\n{expected.schema}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for name in actual.column_names:
        mismatches = np.flatnonzero(~_matches(actual[name], expected[name], tolerance))
        examples = [
            (actual.slice(i, 1).to_pylist(), expected[name][i].as_py())
            for i in mismatches[:2]
        ]
        assert (
            not examples
        ), f"{name} differs in {len(mismatches)} rows, such as {examples}"


def _sort_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    utc_type = pa.timestamp("us", "UTC")
    fields = [
        pa.field(
            field.name, utc_type if pa.types.is_timestamp(field.type) else field.type
        )
        for field in table.schema
    ]
    # Sort by computed doubles last, since they may differ by rounding error.
    sort_fields = sorted(
        fields,
        key=lambda field: pa.types.is_floating(field.type) and field.name != "strike",
    )
    return table.cast(pa.schema(fields)).sort_by(
        [(field.name, "ascending") for field in sort_fields]
    )


def _matches(
    actual: pa.ChunkedArray, expected: pa.ChunkedArray, tolerance: float
) -> np.ndarray:
    if not pa.types.is_floating(actual.type):
        if actual.equals(expected):
            return np.ones(len(actual), bool)
        return np.array(
            [
                left == right
                for left, right in zip(actual.to_pylist(), expected.to_pylist())
            ]
        )
    both_null = actual.is_null().to_numpy() & expected.is_null().to_numpy()
    return both_null | np.isclose(
        actual.to_numpy(), expected.to_numpy(), rtol=1e-12, atol=tolerance
    )
