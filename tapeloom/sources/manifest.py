"""The manifest of a table's live files and their key ranges, used to plan reads and merges."""

import math
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

# The [min, max] of each key column, encoded by `to_ordinal`; None if unknown.
KeyRanges = list[list] | None

# Order-preserving encoders that convert each type to a JSON-serializable number or string.
ORDINAL_ENCODERS = {
    "date": F.unix_date,
    "timestamp": F.unix_micros,
    "binary": F.hex,
    "double": lambda value: F.nanvl(value, F.lit(math.inf)),
}


class LiveFile(NamedTuple):
    """Manifest entry for one file of a `load` that has `load_files` files and `load_rows` rows.

    If `replaces` is set, the file is part of an upsert and may supersede rows in older files.
    """

    load: str
    name: str
    size: int
    ranges: KeyRanges
    replaces: bool
    load_files: int
    load_rows: int | None

    def overlaps(self, ranges: KeyRanges) -> bool:
        """Return whether the file may contain a key within `ranges`."""
        return all(
            None in (*file_range, *other_range)
            or (file_range[0] <= other_range[1] and other_range[0] <= file_range[1])
            for file_range, other_range in zip(self.ranges or (), ranges or ())
        )


def to_ordinal(key_field: StructField, value: Column) -> Column:
    """Encode a `value` of the column `key_field` in the manifest's order-preserving format."""
    return ORDINAL_ENCODERS.get(key_field.dataType.typeName(), lambda x: x)(value)


def key_ranges(key_fields: Sequence[StructField]) -> Column:
    """Return an aggregate expression that computes the rows' `KeyRanges` as a struct."""
    return F.struct(
        *[
            F.array(*(to_ordinal(field, agg(field.name)) for agg in (F.min, F.max)))
            for field in key_fields
        ]
    )


def group_by_load(files: Sequence[LiveFile]) -> dict[str, list[LiveFile]]:
    """Group `files` by load."""
    files_by_load = defaultdict(list)
    for file in files:
        files_by_load[file.load].append(file)
    return files_by_load


def collapse_paths(files: Sequence[LiveFile]) -> list[str]:
    """Return relative paths for exactly these `files`. A complete load uses its folder, so one call can list it."""
    return [
        f"load={path}"
        for load, selected_files in group_by_load(files).items()
        for path in (
            [load]
            if len(selected_files) == selected_files[0].load_files
            else [f"{load}/{file.name}" for file in selected_files]
        )
    ]


def find_files_overlapping_upserts(files: Sequence[LiveFile]) -> list[LiveFile]:
    """Return the files whose key ranges overlap those of a later upsert in `files`."""
    upserts = [
        load_files[0]
        for load_files in group_by_load(files).values()
        if load_files[0].replaces
    ]
    return [
        file
        for file in files
        if any(
            file.load < upsert.load and file.overlaps(upsert.ranges)
            for upsert in upserts
        )
    ]
