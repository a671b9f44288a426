"""Test suffix sorting against Python's sort, and repeat removal against a brute-force window count."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapeloom.llm import queries, repeats
from tapeloom.llm.repeats import remove_repeats
from tapeloom.llm.suffix_sort import HASH_BASE, PrefixHashes, sort_suffixes
from tests.llm.samples import (
    make_skewed_documents,
    make_documents,
    edge_case_rows,
    generate_text,
    read_sample_rows,
)


def reference_repeat_removal(rows: list[tuple], window: int) -> list[tuple]:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        text[start : start + window]
        for _, text in texts
        for start in range(len(text) - window + 1)
    )
    results = []
    for doc_id, text in texts:
        removed = np.zeros(len(text), bool)
        for start in range(len(text) - window + 1):
            if counts[text[start : start + window]] > 1:
                removed[start : start + window] = True
        spans = (
            np.flatnonzero(np.diff(removed, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        results.append(
            (
                doc_id,
                len(text),
                tuple(map(tuple, spans)),
                np.frombuffer(text, np.uint8)[~removed].tobytes(),
            )
        )
    return results


def run_repeat_removal(docs, **options) -> Counter:
    rows = remove_repeats(docs, **options).collect()
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in rows
    )


# Base 1 forces hash collisions between all anagrams.
@pytest.mark.parametrize("base", [HASH_BASE, 1])
@settings(deadline=None)
@given(st.text("ab", min_size=12, max_size=150), st.integers(1, 9))
def test_suffixes_sort_in_byte_order(base, text, depth):
    count = len(text) - depth + 1
    hashes = PrefixHashes(np.frombuffer(text.encode(), np.uint8), base)
    bounds = np.array([0, count // 3, count])
    suffix_array, equals_next = sort_suffixes(hashes, np.arange(count), bounds, depth)
    for start, end in zip(bounds, bounds[1:]):
        windows = [text[offset : offset + depth] for offset in suffix_array[start:end]]
        assert windows == sorted(windows) and sorted(suffix_array[start:end]) == list(
            range(start, end)
        )
        assert equals_next[start:end].tolist() == [
            left == right for left, right in zip(windows, [*windows[1:], None])
        ]


def test_prefix_hashes_give_common_extensions_and_stable_sort():
    hashes = PrefixHashes(np.frombuffer(b"abcabcabd", np.uint8))
    assert hashes.common_extension(
        np.array([0, 0, 0]), np.array([3, 1, 0]), 6
    ).tolist() == [5, 0, 6]
    assert sort_suffixes(hashes, np.arange(7), np.array([0, 7]), 3)[0].tolist() == [
        0,
        3,
        6,
        1,
        4,
        2,
        5,
    ]


@pytest.mark.parametrize("bucket_pieces", [3, 2048])
def test_short_windows_over_small_alphabet_match_reference(spark, bucket_pieces):
    rng = random.Random(0)
    rows = [
        (doc_id, "".join(rng.choices("abé", k=rng.randrange(200))))
        for doc_id in range(150)
    ]
    assert run_repeat_removal(
        make_documents(spark, rows), window=17, bucket_pieces=bucket_pieces
    ) == Counter(reference_repeat_removal(rows, 17))


def test_handles_edge_case_rows_and_passages_at_length_threshold(spark):
    long = generate_text(20, 60)[:200]
    short = generate_text(21, 60)[:199]
    rows = [
        *edge_case_rows(),
        (10, f"1{long}2{short}3"),
        (11, f"4{short}5{long}"),
        (12, long[:150]),
        (13, long[150:]),
    ]
    expected = reference_repeat_removal(rows, 200)
    assert [row[2] for row in expected[-4:]] == [((1, 201),), ((201, 401),), (), ()]
    assert run_repeat_removal(make_documents(spark, rows, clashing=True)) == Counter(
        expected
    )


def test_duplicates_near_duplicates_and_shared_passages_do_not_skew_buckets(
    no_broadcasts, monkeypatch
):
    original = generate_text(30, 80)
    passage = generate_text(31, 60)
    texts = [original] * 100 + [
        f"{original[:i]}#{original[i + 1 :]}" for i in range(0, 400, 4)
    ]
    texts += [
        f"{generate_text(100 + i, 30)} {passage} {generate_text(300 + i, 30)}"
        for i in range(100)
    ]
    rows = list(enumerate(texts))
    original_sorted_spans = repeats._sorted_spans
    bucket_sizes = []

    def spy_sorted_spans(pieces, window):
        bucket_sizes.extend(
            count
            for _, count in pieces.dropna(subset="bucket")
            .groupBy("bucket")
            .count()
            .collect()
        )
        return original_sorted_spans(pieces, window)

    monkeypatch.setattr(repeats, "_sorted_spans", spy_sorted_spans)
    assert run_repeat_removal(
        make_documents(no_broadcasts, rows), bucket_pieces=8
    ) == Counter(reference_repeat_removal(rows, 200))
    assert 1 < max(bucket_sizes) <= 8


def test_removes_repeated_windows_when_buckets_overflow(spark):
    rng = random.Random(1)
    rows = [(doc_id or None, "".join(rng.choices("ab", k=60))) for doc_id in range(40)]
    assert run_repeat_removal(
        make_documents(spark, rows), window=14, bucket_pieces=1
    ) == Counter(reference_repeat_removal(rows, 14))


def test_hash_collision_does_not_mark_unique_window_as_duplicate(spark):
    rows = [
        (key, None, 0, 3, piece) for key, piece in enumerate([b"abc", b"abc", b"xyz"])
    ]
    windows = spark.createDataFrame(
        rows, "row_key long, doc_id long, start int, end int, bytes binary"
    )
    assert sorted(
        row.row_key for row in repeats._find_duplicate_windows(windows).collect()
    ) == [0, 1]


def test_handles_skew_from_heavily_duplicated_row(no_broadcasts):
    docs = make_skewed_documents(no_broadcasts, None, generate_text(32, 50), 100)
    assert run_repeat_removal(docs) == Counter(
        reference_repeat_removal(docs.collect(), 200)
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents(spark, [])).isEmpty()


def test_repeated_passages_query_matches_reference(spark, tiny_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in reference_repeat_removal(
            read_sample_rows(tiny_dir, "documents", "doc_id", "text"), 200
        )
    ]
    assert sorted(queries.repeated_passages(spark, tiny_dir).collect()) == sorted(
        expected
    )
