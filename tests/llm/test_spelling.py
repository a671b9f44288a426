"""Test spelling variant grouping against a reference search. All words and misspellings are synthetic."""

import random
import re
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from tapeloom.llm import queries
from tapeloom.llm.spelling import group_variants, extract_word_occurrences
from tapeloom.llm.trie_frontier import one_edit_pairs
from tests.llm.plain import reference_spelling_variants
from tests.llm.samples import make_documents, edge_case_rows, read_sample_rows
from tests.support.build import make_df


def is_one_deletion_apart(shorter: str, longer: str) -> bool:
    if len(shorter) == len(longer):
        return sum(left != right for left, right in zip(shorter, longer)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def plain_words(texts) -> list[str]:
    return [
        word
        for text in texts
        for word in re.findall("[a-zÀ-ÿ]+", (text or "").encode().lower().decode())
    ]


def test_finds_each_one_edit_pair_once_in_dense_vocabulary(no_broadcasts):
    all_words = [
        "".join(letters)
        for size in range(8)
        for letters in product("aé😀", repeat=size)
    ]
    words = all_words[:40] + sorted(
        random.Random(0).sample(all_words[40:], 500), key=len
    )
    pairs = one_edit_pairs(
        make_df(
            no_broadcasts, "word string, n long", list(zip(words, range(len(words))))
        )
    ).collect()
    assert all(
        (words[row.n], words[row.near_n]) == (row.word, row.near) for row in pairs
    )
    expected = [
        sorted(pair) for pair in combinations(words, 2) if is_one_deletion_apart(*pair)
    ]
    assert sorted(sorted((row.word, row.near)) for row in pairs) == sorted(expected)


def test_canonical_forms_require_10x_count_break_ties_by_code_point_and_resolve_to_root(
    spark,
):
    chain = {"abcdefgh": 2000, "abcdefg": 200, "abcdxfg": 20, "abcdxfgg": 2}
    tie = {"qrstuvw": 2, "qrstuvé": 20, "qrstuvz": 20}
    counts = chain | tie | {"mmmmmmm": 2, "mmmmmmmm": 19, "mmmmmmn": 1, "short": 9}
    text = " ".join(
        f"{word.capitalize()}1" for word, count in counts.items() for _ in range(count)
    )
    assert sorted(
        group_variants(
            extract_word_occurrences(make_documents(spark, [(1, text)]))
        ).collect()
    ) == [
        ("abcdefg", "abcdefgh", "abcdefgh", 200, 2, 2000),
        ("abcdefgh", None, "abcdefgh", 2000, 1, None),
        ("abcdxfg", "abcdefg", "abcdefgh", 20, 2, 200),
        ("abcdxfgg", "abcdxfg", "abcdefgh", 2, 1, 20),
        ("mmmmmmm", None, "mmmmmmm", 2, 1, None),
        ("mmmmmmmm", None, "mmmmmmmm", 19, 1, None),
        ("qrstuvw", "qrstuvz", "qrstuvz", 2, 2, 20),
        ("qrstuvz", None, "qrstuvz", 20, 2, None),
        ("qrstuvé", None, "qrstuvé", 20, 2, None),
    ]


def test_handles_edge_case_rows_and_very_long_words(spark):
    rows = [row for row in edge_case_rows() if row[0] != 7]
    long_words = ["x" * 20_000, "x" * 19_999, "x" * 15_000 + "y" + "x" * 4999]
    docs = make_documents(
        spark, rows + [(7, word) for word in long_words] * 2, clashing=True
    ).withColumn("word", F.lit("extra"))
    extra_columns = {name: F.lit("extra") for name in ("n", "node", "length", "root")}
    actual = sorted(
        group_variants(
            extract_word_occurrences(docs).withColumns(extra_columns)
        ).collect()
    )
    expected = reference_spelling_variants(plain_words(text for _, text in rows))
    assert actual == sorted(
        expected + [(word, None, word, 2, 2, None) for word in long_words]
    )


def test_empty_input_returns_no_rows_and_factor_of_one_raises(spark):
    null_words_df = make_df(spark, "word string", [(None,), (None,)])
    assert (
        group_variants(null_words_df).isEmpty()
        and group_variants(
            extract_word_occurrences(make_documents(spark, []))
        ).isEmpty()
    )
    with pytest.raises(ValueError, match="factor"):
        group_variants(null_words_df, factor=1)


def test_spelling_groups_query_matches_reference(spark, small_dir):
    expected = reference_spelling_variants(
        plain_words(
            text for (text,) in read_sample_rows(small_dir, "documents", "text")
        )
    )
    assert sorted(queries.spelling_groups(spark, small_dir).collect()) == expected
