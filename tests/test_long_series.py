"""Splitting long series into chunks (slabs) must reduce skew without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tapeloom.functions.windows import trailing_window, so_far, whole
from tapeloom.operators.long_series import (
    SLAB_ROWS_SETTING,
    apply_trailing_window,
    with_running_totals,
)
from tests.support.compare import assert_same_rows

KEYS, ORDER = ["symbol"], ["trade_date", "strike"]


def make_skewed_rows(spark, slab_rows: int, count: int):
    """Build a skewed DataFrame spanning two dates, with half of the rows assigned to one symbol."""
    session = spark.newSession()
    session.conf.set(SLAB_ROWS_SETTING, slab_rows)
    return session.range(count).selectExpr(
        "if(id % 2 = 0, 'BÜSY\"', concat('S', id % 41)) AS symbol",
        "date_add(date '2025-01-06', int(id % 4 < 2)) AS trade_date",
        "(id * 7919 % 10007 - 5000) / 3e0 AS strike",
        "id % 13 AS amount",
    )


def with_trailing_sum(rows, series):
    return rows.withColumn("trailing", F.sum("amount").over(trailing_window(series, 9)))


@pytest.mark.parametrize(
    ("slab_rows", "count"), [(1, 30), (3, 200), (100, 3000), (10**9, 200)]
)
def test_chunked_windows_match_standard_windows(spark, slab_rows, count):
    rows = make_skewed_rows(spark, slab_rows, count)
    series = Window.partitionBy(*KEYS).orderBy(*ORDER)
    assert_same_rows(
        apply_trailing_window(rows, KEYS, ORDER, 8, with_trailing_sum),
        with_trailing_sum(rows, series),
    )
    amount_sum = F.sum("amount")
    totals = {
        "amount_so_far": amount_sum.over(so_far(series)),
        "amount_total": amount_sum.over(whole(series)),
    }
    assert_same_rows(
        with_running_totals(rows, KEYS, ORDER, ["amount"]), rows.withColumns(totals)
    )


def test_skewed_series_is_split_into_small_window_partitions(spark):
    def with_partition_size(rows, series):
        return rows.withColumn("size", F.count("*").over(whole(series)))

    partition_sizes = apply_trailing_window(
        make_skewed_rows(spark, 100, 6000), KEYS, ORDER, 8, with_partition_size
    )
    assert partition_sizes.agg(F.max("size")).first()[0] < 3000 / 3
