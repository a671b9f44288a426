"""Price bar versioning (SCD Type 2), so backtests can read point-in-time data without later corrections."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeloom.operators.bars import BAR_COLUMNS, BAR_KEY, BAR_VALUES
from tapeloom.operators.merge import keep_last


def initial_versions(bars: DataFrame) -> DataFrame:
    """Initialize the cleaned stored `bars` as version 1, with a validity interval unbounded at both ends."""
    null_date = F.lit(None).cast("date")
    return bars.withColumns(
        {"version_no": F.lit(1), "known_from": null_date, "known_until": null_date}
    )


def compute_version_changes(versions: DataFrame, downloads: DataFrame) -> DataFrame:
    """Return the existing `versions` to close and the new versions to insert for the accepted `downloads`.

    Downloads are deduplicated to the last row per bar and run. A run opens a new version if a price or the volume
    has changed. Runs up to and including the one that opened the current version are skipped as already applied.
    """
    updates = keep_last(
        downloads.select(*BAR_COLUMNS, "run_date", "row_id"),
        [*BAR_KEY, "run_date"],
        ["row_id"],
    )
    current = versions.filter(F.col("known_until").isNull()).join(
        updates, BAR_KEY, "left_semi"
    )
    timeline = current.select(*BAR_COLUMNS, "known_from", "version_no").unionByName(
        updates.select(*BAR_COLUMNS, F.col("run_date").alias("known_from")),
        allowMissingColumns=True,
    )
    is_stored = F.col("version_no").isNotNull()
    values = F.struct(*BAR_VALUES)
    bar_window = Window.partitionBy(*BAR_KEY)
    version_window = bar_window.orderBy("known_from")
    version_no = (
        F.coalesce(F.first("version_no").over(version_window), F.lit(1))
        + F.row_number().over(version_window)
        - 1
    )
    return (
        timeline.withColumn(
            "applied", F.max(F.when(is_stored, F.col("known_from"))).over(bar_window)
        )
        .filter(
            is_stored
            | F.col("applied").isNull()
            | (F.col("known_from") > F.col("applied"))
        )
        .withColumn("unchanged", values.eqNullSafe(F.lag(values).over(version_window)))
        .filter(~F.col("unchanged"))
        .withColumns(
            {
                "is_new": ~is_stored,
                "version_no": version_no,
                "known_until": F.lead("known_from").over(version_window),
            }
        )
        .filter(F.col("is_new") | F.col("known_until").isNotNull())
        .drop("applied", "unchanged", "is_new")
    )


def versions_as_of(versions: DataFrame, as_of: date) -> DataFrame:
    """Return the versions that were current after the run on `as_of`."""
    has_started, has_ended = (
        F.col(name) <= F.lit(as_of) for name in ("known_from", "known_until")
    )
    return versions.filter(
        (F.col("known_from").isNull() | has_started)
        & (F.col("known_until").isNull() | ~has_ended)
    )
