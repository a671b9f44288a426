"""Check that open interest changes are aggregated in partitions of bounded size."""

import re

from tapeloom.operators.open_interest import open_interest_changes
from tests.support import build
from tests.support.build import day, values


def test_partition_count_scales_with_contract_count(spark, monkeypatch, capsys):
    monkeypatch.setattr("tapeloom.session.TASK_ROWS", 4)
    strike_count = spark.sparkContext.defaultParallelism + 3
    legs = [
        (
            2 * strike + offset,
            "A",
            day(offset),
            "OPTSTK",
            "CE",
            float(strike),
            day(9),
            5 + 2 * offset,
            1,
        )
        for strike in range(strike_count)
        for offset in (0, 1)
    ]
    changes = open_interest_changes(
        build.make_df(spark, "option_legs", legs), build.make_listings(spark, "A")
    )
    changes.explain("formatted")
    assert re.search(
        rf"hashpartitioning\(.*previous_date.*strike.*, {strike_count}\)",
        capsys.readouterr().out,
    )
    assert values(changes, "option_type", "open_interest", "built") == [
        ("CE", 7 * strike_count, 2 * strike_count),
        ("PE", 0, 0),
    ]
