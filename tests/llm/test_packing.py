from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tickpress.llm import packing, tokens
from tickpress.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    pack_documents,
)
from tickpress.llm.tokens import Encoder, load_tokenizer, get_tokenizer_path

END = 2


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def encode(path):
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def validate_and_get_fill_sizes(pieces_df, rows, encode, capacity):
    """Assert that the pieces match the tokenized rows and are packed contiguously; return each sequence's length."""
    expected = Counter()
    for doc_id, text in rows:
        ids = [*encode(text), END]
        ends = range(len(ids), 0, -capacity)[::-1]
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            expected[doc_id, piece, start, tuple(ids[start:end])] += 1
    actual, fill_sizes = Counter(), defaultdict(int)
    for row in sorted(pieces_df.collect(), key=lambda row: row.offset):
        actual[
            row.doc_id,
            row.piece,
            row.start,
            tuple(np.frombuffer(row.ids, "<u4").tolist()),
        ] += 1
        assert (row.offset, 4 * row.length) == (
            fill_sizes[row.sequence_id],
            len(row.ids),
        )
        fill_sizes[row.sequence_id] += row.length
    assert actual == expected
    assert max(fill_sizes.values()) <= capacity
    return list(fill_sizes.values())


@pytest.mark.parametrize("remembered", [5, 1 << 20])
def test_cached_per_word_encoding_matches_tokenizer(
    path, encode, monkeypatch, remembered
):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", remembered)
    encoder = Encoder(*load_tokenizer(path))
    fragments = st.sampled_from(
        [*"   \n\n\t\r\x1c\x85  aé1.'漢🙂\x00", "the", "'s", "'ll", "<|endoftext|>"]
    )

    @settings(deadline=None, database=None, max_examples=400)
    @given(
        st.lists(
            st.none() | st.lists(fragments, max_size=20).map("".join),
            min_size=1,
            max_size=5,
        )
    )
    def assert_matches_tokenizer(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == [
            encode(text) for text in texts
        ]

    assert_matches_tokenizer()


def test_other_tokenizers_fall_back_to_full_text_encoding():
    tokenizer, lengths = load_tokenizer(get_tokenizer_path("word_bpe_49k.json"))
    ids, offsets = Encoder(tokenizer, lengths).encode(pa.array(["Two  Words", None]))
    assert ids.tolist() == tokenizer.encode("Two  Words", add_special_tokens=False).ids
    assert offsets.tolist() == [0, 2, 2]


def test_best_fit_decreasing_selects_tightest_bin():
    bins, offsets, fill_sizes = best_fit_decreasing(np.array([1, 7, 4, 5, 3]), 10)
    assert (bins.tolist(), offsets.tolist(), fill_sizes.tolist()) == (
        [1, 0, 1, 1, 0],
        [9, 0, 5, 0, 7],
        [10, 10],
    )


def test_handles_edge_case_texts_duplicate_rows_and_conflicting_columns(
    spark, path, encode
):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        " a" * 127,
        generate_text(1, 60_000),
        *(generate_text(n, n % 50) for n in range(300)),
    ]
    rows = [*enumerate(texts), (3, "one"), (3, "another"), (None, "no id")]
    pieces_df = pack_documents(
        with_conflicting_columns(documents(spark, rows), "length", "ids", "fill"),
        path,
        END,
        capacity=64,
    )
    fill_sizes = validate_and_get_fill_sizes(pieces_df, rows, encode, 64)
    assert len(fill_sizes) <= sum(fill_sizes) / 64 + 3
    sequences = assemble_sequences(pieces_df).collect()
    assert sorted(len(row.ids) // 4 for row in sequences) == sorted(fill_sizes)
    assert all(len(row.ids) == 4 * sum(row.lengths) for row in sequences)


def test_underfilled_sequences_are_merged_hierarchically(
    spark, path, encode, monkeypatch
):
    monkeypatch.setattr(packing, "FIRST_GROUP", 2)
    monkeypatch.setattr(packing, "FAN_IN", 2)
    rows = [(n, " a" * 9) for n in range(20)]
    pieces_df = pack_documents(
        documents(spark, rows).repartitionByRange(20, "doc_id"), path, END, capacity=200
    )
    assert validate_and_get_fill_sizes(pieces_df, rows, encode, 200) == [200]


def test_merging_terminates_when_no_sequences_can_be_combined(
    spark, path, encode, monkeypatch
):
    monkeypatch.setattr(packing, "LARGEST_GROUP", 4)
    rows = [(n, " a" * 5) for n in range(30)]
    assert (
        validate_and_get_fill_sizes(
            pack_documents(documents(spark, rows), path, END, capacity=10),
            rows,
            encode,
            10,
        )
        == [6] * 30
    )


def test_empty_input(spark, path):
    assert pack_documents(documents(spark, []), path, END).collect() == []
