from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    numbered,
    split,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal
from tickpress.llm.mixing import (
    compute_capped_targets,
    mix_sources,
    permute,
    sample_shard_counts,
)
from tickpress.llm.queries import rotating_weights

SOURCES = ["hot"] * 60 + ["Zeta"] * 12 + ["écho"] * 2 + [None] * 14
ROWS = [
    (n, " ".join(numbered(f"d{n}_", n * 37 % 90)), None, source)
    for n, source in enumerate(SOURCES)
]


def mixed(docs, seed=0):
    return mix_sources(
        docs, rotating_weights, block_words=16, blocks_per_shard=40, seed=seed
    )


@pytest.fixture(scope="module")
def mix(spark):
    return mixed(documents(spark, ROWS))


def test_excess_above_cap_is_redistributed():
    targets = compute_capped_targets(
        {"a": 10, "b": 100, "c": 890, "d": 0, "e": 50},
        {"a": 2, "b": 1, "c": 1, "d": 1},
        1000,
        3,
    )
    assert targets == {"a": 30, "b": 300, "c": 670, "d": 0, "e": 0}


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_permute_is_bijective(size):
    first, second = (
        permute(np.arange(size), np.full(size, size), np.full(size, key, np.uint64))
        for key in (5, 500)
    )
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 16 or list(first) != list(second)


def test_shard_counts_are_multinomial_and_sum_to_totals():
    block_totals = np.array([30_000, 0, 90_000, 5 * 10**12])
    offsets, counts = map(
        np.array,
        zip(
            *(sample_shard_counts(block_totals, shard, 300, 1) for shard in range(300))
        ),
    )
    assert (offsets == counts.cumsum(axis=0) - counts).all() and (
        counts.sum(axis=0) == block_totals
    ).all()
    assert counts.var(axis=0) == pytest.approx(block_totals / 300, rel=0.25)


def test_each_source_is_sampled_to_its_target(mix):
    rows = mix.usage().collect()
    sampled_by_source = Counter()
    for row in rows:
        sampled_by_source[row.source] += row.taken
        assert (
            row.size * (row.target // row.source_size)
            <= row.taken
            <= row.size * -(-row.target // row.source_size)
        )
    targets = {row.source: row.target for row in rows}
    assert sampled_by_source == pytest.approx(targets, abs=0.5)
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in rows))
    assert (
        targets["hot"]
        == pytest.approx(2 * targets["Zeta"])
        == pytest.approx(2 * targets[None])
    )
    assert all(row.taken == 3 * row.size for row in rows if row.source == "écho")


def test_blocks_documents_and_usage_have_consistent_word_counts(mix):
    blocks = mix.blocks().collect()
    word_counts = Counter(word for block in blocks for word in block.words)
    assert word_counts == Counter(
        word for row in mix.documents().collect() for word in split(row.text)
    )
    words_per_doc = Counter(
        int(word[1:].split("_")[0]) for word in word_counts.elements()
    )
    assert words_per_doc == Counter(
        {row.doc_id: row.taken for row in mix.usage().collect()}
    )
    partial_block_counts = Counter(
        (block.source, block.epoch) for block in blocks if len(block.words) != 16
    )
    assert max(partial_block_counts.values()) == 1
    for shard, size in Counter(block.shard for block in blocks).items():
        assert sorted(block.slot for block in blocks if block.shard == shard) == list(
            range(size)
        )


def test_mix_depends_on_seed_but_not_row_order_or_partitioning(spark, mix):
    assert_rows_equal(
        mixed(documents(spark, ROWS[::-1]).repartition(5)).spans, mix.spans
    )
    assert (
        not mixed(documents(spark, ROWS), seed=1).spans.exceptAll(mix.spans).isEmpty()
    )


def test_handles_edge_case_texts_duplicate_rows_and_conflicting_columns(spark):
    texts = [*EDGE_CASE_TEXTS, "word " * 500_000]
    docs = with_conflicting_columns(
        documents(spark, [*texts, (3, texts[3]), (None, "lost")]),
        "size",
        "spans",
        "epoch",
    )
    single_source_mix = mix_sources(docs, {None: 1})
    sizes = [len(split(text)) for text in texts]
    assert_rows_equal(
        single_source_mix.usage().select("doc_id", "size", "taken"),
        zip(range(len(texts)), sizes, sizes),
    )
    expected = [(text, "mine", "mine", "mine") for text in texts if split(text)]
    assert_rows_equal(
        single_source_mix.documents().select("text", "size", "spans", "epoch"), expected
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_input_or_empty_texts(spark, texts):
    assert [row.taken for row in mixed(documents(spark, texts)).usage().collect()] == [
        0
    ] * len(texts)
