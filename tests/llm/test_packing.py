"""Test sequence packing for lossless round trips, full sequences and balanced steps."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tapeloom.llm import packing, queries
from tapeloom.llm.packing import (
    PackingSchedule,
    balance_steps,
    pack_documents,
    place_pieces,
)
from tapeloom.llm.tokens import Vocabulary
from tests.llm.samples import (
    make_skewed_documents,
    make_documents,
    edge_case_rows,
    generate_text,
    read_sample_rows,
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_file(queries.PACKING_TOKENIZER)


def encode_token_bytes(vocabulary: Vocabulary, rows: list[tuple]) -> list[tuple]:
    encode = Tokenizer.from_str(vocabulary.definition).encode
    encoded = (
        (doc_id, encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    )
    return [(doc_id, np.array([*ids, 0], "<u4").tobytes()) for doc_id, ids in encoded]


def sequence_lengths(pieces: list) -> Counter:
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            piece.offset == lengths[piece.sequence_id]
            and piece.offset + piece.length <= piece.context <= 1024
        )
        lengths[piece.sequence_id] += piece.length
    return lengths


def test_assigns_remainders_to_tiers_and_fills_gaps_from_shorter_tiers():
    pieces, contexts = place_pieces(np.array([13, 3, 4, 2]), (2, 4, 8))
    assert contexts.tolist() == [8, 8, 4, 2]
    assert np.transpose(pieces).tolist() == [
        [0, 0, 8, 0, 0],
        [0, 8, 5, 1, 0],
        [1, 0, 3, 1, 5],
        [2, 0, 4, 2, 0],
        [3, 0, 2, 3, 0],
    ]


@settings(deadline=None)
@given(st.lists(st.integers(1, 70), min_size=1, max_size=60))
def test_all_sequences_except_last_are_full(lengths):
    pieces, contexts = place_pieces(np.array(lengths), (4, 16, 32))
    packed_lengths = np.bincount(pieces.sequence, pieces.length)
    assert np.bincount(pieces.document, pieces.length).tolist() == lengths
    assert (packed_lengths[:-1] == contexts[:-1]).all() and packed_lengths[
        -1
    ] <= contexts[-1]


def test_steps_use_one_context_length_and_balance_load_across_ranks():
    schedule = PackingSchedule()
    pieces, contexts = place_pieces(
        np.random.default_rng(0).geometric(1 / 400, 6000), schedule.contexts
    )
    costs = np.bincount(pieces.sequence, pieces.length**2)
    steps, ranks = balance_steps(contexts, costs, schedule)
    assert len(set(contexts)) > 1 and len(set(zip(steps, contexts))) == steps.max() + 1
    rank_loads = np.zeros((steps.max() + 1, schedule.ranks))
    np.add.at(rank_loads, (steps, ranks), costs)
    assert rank_loads.mean(axis=1).sum() > 0.98 * rank_loads.max(axis=1).sum()


def test_schedule_rejects_incompatible_context_lengths():
    with pytest.raises(ValueError, match="multiple"):
        PackingSchedule(contexts=(100, 1024))


def test_edge_case_rows_round_trip(spark, vocabulary, monkeypatch):
    monkeypatch.setattr(packing, "BLOCK_BYTES", 300)
    pieces = pack_documents(
        make_documents(spark, edge_case_rows(), clashing=True), vocabulary, 0
    ).collect()
    sequence_lengths(pieces)
    rebuilt = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (
            len(rebuilt[piece.doc_id, piece.doc_tokens, piece.copy]) == 4 * piece.start
        )
        rebuilt[piece.doc_id, piece.doc_tokens, piece.copy] += piece.token_ids
    assert Counter((key[0], ids) for key, ids in rebuilt.items()) == Counter(
        encode_token_bytes(vocabulary, edge_case_rows())
    )


def test_skewed_duplicates_are_packed_losslessly_across_shards(spark, vocabulary):
    text = generate_text(1, 100)
    pieces = pack_documents(
        make_skewed_documents(spark, 0, text, 300), vocabulary, 0, shard_bytes=80_000
    ).collect()
    sequence_lengths(pieces)
    rebuilt = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        rebuilt[piece.doc_id, piece.copy] += piece.token_ids
    assert Counter(rebuilt.values()) == {
        encode_token_bytes(vocabulary, [(0, text)])[0][1]: 900
    }
    copies_per_shard = Counter(
        p.sequence_id >> packing.SHARD_SHIFT for p in pieces if p.doc_id == p.start == 0
    )
    assert copies_per_shard.total() == 300 and max(copies_per_shard.values()) <= 150


def test_empty_input_returns_no_pieces(spark, vocabulary):
    assert pack_documents(make_documents(spark, []), vocabulary, 0).isEmpty()


def test_packed_sequences_is_deterministic_with_low_padding_on_sample_data(
    spark, vocabulary, small_dir
):
    pieces = queries.packed_sequences(spark, small_dir).collect()
    ids = dict(
        encode_token_bytes(
            vocabulary, read_sample_rows(small_dir, "documents", "doc_id", "text")
        )
    )
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][4 * piece.start : 4 * (piece.start + piece.length)]
        )
    lengths = sequence_lengths(pieces).values()
    assert 4 * sum(lengths) == sum(map(len, ids.values()))
    assert sum(
        1024 - length for length in lengths if length.bit_count() > 1
    ) < 0.02 * sum(lengths)
    assert sorted(pieces) == sorted(
        queries.packed_sequences(spark, small_dir).collect()
    )
