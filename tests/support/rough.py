"""Generate a deliberately corrupted copy of the input tables for testing."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tapeloom.sources.inputs import SCHEMAS
from tests.support.build import append_input_file

NULLABLE_COLUMNS = {
    "listings": ["sector", "industry"],
    "bar_history": [
        "trade_date",
        "open_price",
        "high_price",
        "low_price",
        "close_price",
        "volume",
    ],
    "vendor_bars": [
        "date_text",
        "open_price",
        "high_price",
        "low_price",
        "close_price",
        "volume",
    ],
    "option_legs": [
        "instrument",
        "option_type",
        "strike",
        "expiry_date",
        "open_interest",
        "volume",
    ],
    "option_chains": ["http_status", "payload"],
    "news_responses": ["ticker", "http_status", "payload"],
    "headlines": ["ticker", "title", "published", "country"],
    "headline_labels": ["title", "tone"],
    "entity_labels": ["title", "symbol", "tone"],
}
SKEWED_COLUMNS = {
    "listings": ["industry"],
    "bar_history": ["symbol"],
    "vendor_bars": ["ticker"],
    "option_legs": ["symbol"],
    "option_chains": ["symbol"],
    "headlines": ["title", "ticker"],
}
TABLES_WITH_DUPLICATES = {
    "vendor_bars",
    "option_chains",
    "news_responses",
    "headlines",
    "topic_phrases",
}
EDGE_CASE_NUMBERS = [None, float("nan"), float("inf"), float("-inf"), 0.0, -5.0]


def write_dirty_copy(source_dir: str, target_dir: Path) -> None:
    """Copy the tables in random order with nulls, edge-case numbers, duplicates and a hot key in a third of rows."""
    rng = random.Random(7)
    for name in SCHEMAS:
        table = pq.read_table(Path(source_dir, f"{name}.parquet"))
        # Rows with the same ID must stay identical, so deduplicate first and add duplicates after corrupting values.
        rows = list({repr(row): row for row in table.to_pylist()}.values())
        for column in SKEWED_COLUMNS.get(name, []):
            hot_key = next(row[column] for row in rows if row[column])
            for row in rng.sample(rows, len(rows) // 3):
                row[column] = hot_key
        for column in NULLABLE_COLUMNS.get(name, []):
            for row in rng.sample(rows, 1 + len(rows) // 40):
                row[column] = (
                    rng.choice(EDGE_CASE_NUMBERS)
                    if pa.types.is_floating(table[column].type)
                    else None
                )
        if name in TABLES_WITH_DUPLICATES:
            rows += rng.choices(rows, k=len(rows) // 5)
        rng.shuffle(rows)
        for part in range(3):
            append_input_file(
                target_dir, name, pa.Table.from_pylist(rows[part::3], table.schema)
            )
