"""Bloom filters and their use as a prefilter in phrase matching. All names and titles are synthetic."""

import pytest
from pyspark.sql import functions as F

from tapeloom.operators.bloom import BloomLayout
from tapeloom.operators.phrases import match_phrases
from tests.support.build import make_df, values
from tests.support.meters import metered


@pytest.mark.parametrize(
    ("bits_per_key", "probes", "false_alarms"), [(32, 1, 200), (48, 4, 0)]
)
def test_filter_has_no_false_negatives_and_few_false_positives(
    spark, bits_per_key, probes, false_alarms
):
    layout = BloomLayout(F.lit(5000 * bits_per_key // 64), probes)
    key = F.col("id")
    candidates = spark.range(205_000).filter(
        layout.might_contain(layout.build(spark.range(5000), key).scalar(), key)
    )
    true_positives, false_positives = candidates.agg(
        F.count_if(key < 5000), F.count_if(key >= 5000)
    ).first()
    assert true_positives == 5000 and false_positives <= false_alarms


def test_empty_filter_rejects_all_keys(spark):
    layout, key = BloomLayout(F.lit(4)), F.col("id")
    assert (
        spark.range(100)
        .filter(layout.might_contain(layout.build(spark.range(0), key).scalar(), key))
        .isEmpty()
    )


def test_tokens_that_start_no_phrase_are_filtered_before_shuffle(no_broadcasts):
    words_sql = "array_join(transform(sequence(1, 20), n -> 'w' || (id * 20 + n)), ' ')"
    titles = no_broadcasts.range(5000).selectExpr(
        "id", f"{words_sql} || if(id < 9, ' Acme Mills', ' acme') AS title"
    )
    phrases = make_df(
        no_broadcasts,
        "phrase string",
        [("acme mills",), ("Acme Mills of the North",), ("",), (None,)],
    )
    with metered(no_broadcasts) as metrics:
        matches = match_phrases(titles, phrases).select("id", "position").collect()
    assert sorted(matches) == [(title_id, 20) for title_id in range(9)]
    assert metrics.rows_shuffled < 50


def test_saturated_filter_preserves_all_matches(spark):
    titles = spark.range(300).selectExpr(
        "id", "concat_ws(' ', 'n' || id, 'n' || (id + 1), 'n' || (id + 2)) AS title"
    )
    phrases = spark.range(0, 300, 2).selectExpr(
        "concat_ws(' ', 'n' || id, 'n' || (id + 1)) AS phrase"
    )
    assert values(match_phrases(titles, phrases, (1, 1)), "id", "position") == [
        (n, n % 2) for n in range(299)
    ]
