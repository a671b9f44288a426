"""Test text tokenization and the round trip through ORC token files."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyarrow import orc
from tokenizers import Tokenizer

from tapeloom.llm import queries, tokens
from tapeloom.llm.token_files import OrcLayout, read_token_files, write_token_files
from tapeloom.llm.tokens import Encoder, Vocabulary
from tests.llm.samples import (
    make_skewed_documents,
    make_documents,
    edge_case_rows,
    generate_text,
    read_sample_rows,
)

FRAGMENTS = [
    *tokens.PROBE_PARTS,
    "<|endoftext|>",
    "'s",
    "'ll",
    "\r",
    "\x85",
    "\u2003",
    "×",
    "İ",
    "ß",
    "😀",
    "_",
    "a",
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_file(queries.FILE_TOKENIZER)


@pytest.fixture(
    scope="module", params=[queries.FILE_TOKENIZER, queries.PACKING_TOKENIZER]
)
def encoder(request):
    return Encoder(Vocabulary.from_file(request.param), end_id=1)


def reference_token_ids(tokenizer: Tokenizer, texts) -> list[list[int]]:
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


def encode_texts(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    ids, bounds = encoder.encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(ids, bounds[1:-1])]


@settings(max_examples=300, deadline=None)
@example(texts=["\n\n", "word"])
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_cached_piece_encoding_matches_full_text_encoding(encoder, texts):
    assert encoder.by_pieces
    assert encode_texts(encoder, texts) == reference_token_ids(encoder.tokenizer, texts)


def test_full_cache_does_not_change_token_ids(encoder, monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_PIECES", 20)
    for seed in range(3):
        assert encode_texts(encoder, [generate_text(seed, 200)]) == reference_token_ids(
            encoder.tokenizer, [generate_text(seed, 200)]
        )
        assert len(encoder.pieces) == 20


def test_cache_slot_collisions_do_not_change_token_ids(vocabulary, monkeypatch):
    monkeypatch.setattr(tokens, "SLOT_BITS", 3)
    colliding_encoder = Encoder(vocabulary, end_id=1)
    assert colliding_encoder.by_pieces
    for seed in (0, 1, 0):
        assert encode_texts(
            colliding_encoder, [generate_text(seed, 200)]
        ) == reference_token_ids(
            colliding_encoder.tokenizer, [generate_text(seed, 200)]
        )


def test_multi_chunk_batch_preserves_order(encoder):
    texts = [
        generate_text(0, 90_000),
        "",
        generate_text(1, 90_000),
        generate_text(2, 10),
    ]
    assert encode_texts(encoder, texts) == reference_token_ids(encoder.tokenizer, texts)


def test_prefix_space_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_str(
        Vocabulary.from_file(queries.PACKING_TOKENIZER).definition
    )
    tokenizer.pre_tokenizer.add_prefix_space = True
    prefix_encoder = Encoder(Vocabulary(tokenizer.to_str()), end_id=1)
    assert not prefix_encoder.by_pieces
    assert encode_texts(
        prefix_encoder, ["One, two.\nThree", ""]
    ) == reference_token_ids(tokenizer, ["One, two.\nThree", ""])


def test_edge_case_rows_round_trip_in_sorted_order(spark, vocabulary, tmp_path):
    write_token_files(
        make_documents(spark, edge_case_rows(), clashing=True),
        str(tmp_path),
        vocabulary,
        1,
    )
    rows = sorted(
        edge_case_rows(), key=lambda row: (row[0] is None, row[0] or 0, row[1] or "")
    )
    ids = reference_token_ids(
        Tokenizer.from_str(vocabulary.definition), (text for _, text in rows)
    )
    expected = zip(
        (doc_id for doc_id, _ in rows),
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        ids,
    )
    assert read_token_files(spark, str(tmp_path)).orderBy("start").collect() == list(
        expected
    )


@pytest.mark.parametrize("doc_id", [450, None])
def test_skewed_doc_id_spans_multiple_files_and_preserves_order(
    spark, vocabulary, tmp_path, doc_id
):
    docs = make_skewed_documents(spark, doc_id, generate_text(1, 100), 300)
    write_token_files(docs, str(tmp_path), vocabulary, 1, OrcLayout(shard_bytes=80_000))
    rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    doc_ids = sorted(
        (row.doc_id for row in docs.collect()), key=lambda id_: (id_ is None, id_)
    )
    assert [(row.doc_id, row.start) for row in rows] == [
        (id_, i * rows[0].n_tokens) for i, id_ in enumerate(doc_ids)
    ]
    assert (
        max(orc.ORCFile(path).nrows for path in (tmp_path / "shards").glob("*.orc"))
        <= 150
    )


def test_empty_input_returns_no_rows(spark, vocabulary, tmp_path):
    write_token_files(make_documents(spark, []), str(tmp_path), vocabulary, 1)
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_orc_files_have_stripes_row_indexes_bloom_filters_and_predicate_pushdown(
    spark, vocabulary, tmp_path
):
    count = 300 * spark.sparkContext.defaultParallelism
    docs = make_documents(spark, [(2 * i, generate_text(i, 150)) for i in range(count)])
    write_token_files(
        docs, str(tmp_path), vocabulary, 1, OrcLayout(stripe_bytes=16_384)
    )
    largest_file = max(
        (tmp_path / "shards").glob("*.orc"), key=lambda path: path.stat().st_size
    )
    assert (
        orc.ORCFile(largest_file).nstripes > 1
        and orc.ORCFile(largest_file).row_index_stride == 1000
    )

    orc_file_class = spark._jvm.org.apache.orc.OrcFile
    options = orc_file_class.readerOptions(spark._jsc.hadoopConfiguration())
    reader = orc_file_class.createReader(
        spark._jvm.org.apache.hadoop.fs.Path(str(largest_file)), options
    )
    footer = " ".join(
        reader.rows().readStripeFooter(reader.getStripes()[0]).toString().split()
    )
    assert (
        "kind: BLOOM_FILTER_UTF8 column: 2" in footer
        and "kind: ROW_INDEX column: 2" in footer
    )
    assert footer.count("kind: DIRECT_V2") == 6

    filtered_df = read_token_files(spark, str(tmp_path), [10, 11, 500])
    assert sorted(row.doc_id for row in filtered_df.collect()) == [10, 500]
    assert "In(doc_id" in filtered_df._jdf.queryExecution().executedPlan().toString()


def test_orc_token_files_query_matches_reference_checksums(spark, vocabulary, tiny_dir):
    rows = sorted(read_sample_rows(tiny_dir, "documents", "doc_id", "text"))
    ids = reference_token_ids(
        Tokenizer.from_str(vocabulary.definition), (text for _, text in rows)
    )
    checksums = (zlib.crc32(np.array(token_ids, "<u4")) for token_ids in ids)
    expected = zip(
        (doc_id for doc_id, _ in rows),
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        checksums,
    )
    assert sorted(queries.orc_token_files(spark, tiny_dir).collect()) == list(expected)
