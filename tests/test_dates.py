"""Check that common date formats use a fast path that matches the general parser."""

from datetime import date
from itertools import product

import pytest
from pyspark.sql import functions as F

from tapeloom.functions import times
from tests.support.build import make_df, values


@pytest.mark.parametrize(
    ("pattern", "text"), [("yyyy-MM-dd", "2024-02-29"), ("dd-MMM-yyyy", "29-Feb-2024")]
)
def test_common_date_formats_use_fast_path(spark, monkeypatch, pattern, text):
    monkeypatch.setattr(
        times, "parse_instant", lambda *_: F.lit(None).cast("timestamp")
    )
    assert spark.range(1).select(times.parse_date(F.lit(text), pattern)).first()[
        0
    ] == date(2024, 2, 29)


@pytest.mark.parametrize("pattern", ["yyyy-MM-dd", "dd-MMM-yyyy"])
def test_parse_date_matches_general_parser(spark, pattern):
    years = [
        "0000",
        "0001",
        "1000",
        "1500",
        "1582",
        "1900",
        "2024",
        "2025",
        "9999",
        "12025",
        "25",
    ]
    months = [*times.MONTHS, "JAN", "feb", "Sept", "00", "1", "02", "10", "13"]
    dates = list(product(years, months, ["00", "1", "01", "10", "29", "31", "32"]))
    date_strings = [
        "-".join(parts[::step]) + suffix
        for parts in dates
        for step in (1, -1)
        for suffix in ("", " ", "\n", "T00")
    ]
    text = F.col("text")
    actual = times.parse_date(text, pattern)
    expected = times.utc_day(times.parse_instant(text, pattern))
    df = make_df(
        spark, "text string", [(value,) for value in [*date_strings, "", None]]
    )
    assert values(df.filter(~actual.eqNullSafe(expected)), "text") == []
