"""Incremental load state: tracks processed input so that a job's next run reads and parses only new data."""

from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeloom.sources.folders import glob_paths, read_json, write_json
from tapeloom.sources.inputs import InputSource, LandingTable, rows_of
from tapeloom.sources.table import Table

# Ledger key for rows with a null date.
NULL_DATE_KEY = ""


class StateRecord:
    """A small piece of persistent state for the job that maintains `table`. Each version is a new JSON file."""

    def __init__(self, table: Table, name: str):
        self._spark = table.spark
        self._folder = f"{table.path}/_{name}"

    def read(self) -> dict:
        """Return the latest version, or an empty dict if there is none."""
        versions = self._versions()
        return read_json(self._spark, versions[-1]) if versions else {}

    def write(self, state: dict) -> None:
        """Write a new version atomically."""
        versions = self._versions()
        next_version = (
            int(versions[-1].rpartition("/")[2].removesuffix(".json")) + 1
            if versions
            else 1
        )
        write_json(self._spark, f"{self._folder}/{next_version:08d}.json", state)

    def _versions(self) -> list[str]:
        return glob_paths(self._spark, f"{self._folder}/*.json")


class LoadLedger:
    """Tracks which days of `source` still need to be loaded into `table`.

    Changes are detected from each day's row count and a checksum of `key_columns`, so no payload is read. Both values
    are additive, so for a `LandingTable` only files added since the last run are read to update them. A late or
    replaced row marks its entire day as pending: jobs are idempotent, and choosing which rows to keep requires all
    rows for that day.
    """

    def __init__(
        self, table: Table, source: InputSource, day: Column, *key_columns: Column | str
    ):
        self._record = StateRecord(table, "ledger")
        self._landed = source
        self.day = day
        self._identity = key_columns
        self._finished = {"days": {}, "files": [], "terms": {}} | self._record.read()
        self._files = sorted(source.files) if isinstance(source, LandingTable) else []
        self._terms = dict(self._finished["terms"])
        self._days = self._tally()
        self.landed_days: list[date | None] = [
            _parse_date_key(key) for key in self._days
        ]
        changed_keys = (
            key
            for key, totals in self._days.items()
            if self._finished["days"].get(key) != totals
        )
        self.pending_days: list[date | None] = [
            _parse_date_key(key) for key in changed_keys
        ]

    def pending(self) -> DataFrame:
        """Return the source rows for the pending days. Rows with a null date are tracked as a separate day."""
        return self.rows_of(self.pending_days)

    def rows_of(self, days: list[date | None]) -> DataFrame:
        """Return the source rows for `days`. If all of those days are new, older files are not read."""
        all_new = self._added is not None and not {
            *map(_parse_date_key, self._finished["days"])
        } & {*days}
        date_filter = self.day.isin([day for day in days if day])
        return (self._added if all_new else rows_of(self._landed)).filter(
            date_filter | (self.day.isNull() & (None in days))
        )

    def reopen_later_days(self) -> None:
        """Mark all days after the earliest pending day as pending, for jobs where later days depend on earlier ones."""
        if earliest := min(filter(None, self.pending_days), default=None):
            later_days = [day for day in self.landed_days if day and day > earliest]
            self.pending_days = list(dict.fromkeys([*self.pending_days, *later_days]))

    def has_changed(self, dependency: str, version: str) -> bool:
        """Track the `version` of a `dependency` and return whether it has changed since the last completed run."""
        self._terms[dependency] = version
        return self._finished["terms"].get(dependency) != version

    def finish(self) -> None:
        """Commit the pending days as loaded. Call this after writing the data, so an interruption loses nothing."""
        state = {"days": self._days, "files": self._files, "terms": self._terms}
        if state != self._finished:
            self._record.write(state)

    @cached_property
    def _added(self) -> DataFrame | None:
        """Rows from newly added files, or None unless all earlier files are tracked and unchanged."""
        processed = set(self._finished["files"])
        return (
            self._landed.read(set(self._files) - processed)
            if processed and processed <= set(self._files)
            else None
        )

    def _tally(self) -> dict[str, list[int]]:
        totals, df = (
            ({}, rows_of(self._landed))
            if self._added is None
            else (dict(self._finished["days"]), self._added)
        )
        for day, *deltas in (
            df.groupBy(self.day).agg(*_checksum_aggregates(*self._identity)).collect()
        ):
            key = day.isoformat() if day else NULL_DATE_KEY
            totals[key] = [
                previous + int(delta)
                for previous, delta in zip(totals.get(key, (0, 0)), deltas)
            ]
        return totals


def compute_data_version(df: DataFrame) -> str:
    """Return a fingerprint of `df` (row count and checksum) that is independent of row order."""
    return "{}:{}".format(*df.agg(*_checksum_aggregates(*df.columns)).first())


def reset_ledger(table: Table) -> None:
    """Reset the ledger for `table` so that its job reprocesses all days."""
    if (record := StateRecord(table, "ledger")).read():
        record.write({})


def _checksum_aggregates(*key_columns: Column | str) -> list[Column]:
    return [F.count("*"), F.sum(F.xxhash64(*key_columns).cast("decimal(28,0)"))]


def _parse_date_key(name: str) -> date | None:
    return None if name == NULL_DATE_KEY else date.fromisoformat(name)
