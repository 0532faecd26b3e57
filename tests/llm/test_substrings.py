import random

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    numbered,
    generate_text,
    split,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal
from tickpress.llm import arrays, substrings
from tickpress.llm.substrings import remove_duplicate_spans, find_duplicate_spans


def brute_force_dedup(texts, window):
    seen = set()
    for words in map(split, texts):
        ngrams = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        duplicate_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window)
        }
        seen.update(ngrams)
        yield [
            word
            for position, word in enumerate(words)
            if position not in duplicate_positions
        ], len(words), len(duplicate_positions)


def assert_matches_brute_force(spark, texts, window):
    rows_by_id = collect_by_id(
        remove_duplicate_spans(documents(spark, texts).repartition(4), window)
    )
    actual = [
        (split(row.text), row.n_words, row.n_removed)
        for _, row in sorted(rows_by_id.items())
    ]
    assert actual == list(brute_force_dedup(texts, window))
    return rows_by_id


def generate_overlapping_texts(seed):
    """Generate texts that mix random words with random slices of three shared passages, one of them periodic."""
    rng = random.Random(seed)
    passages = [
        numbered("p", 80),
        generate_text(seed, 120).split(),
        ["la", "le", "lu"] * 20,
    ]

    def sample_fragment():
        passage = rng.choice(passages)
        start = rng.randrange(len(passage))
        return (
            passage[start : start + rng.randrange(60)]
            + generate_text(rng.random(), rng.randrange(4)).split()
        )

    return [
        rng.choice(" \n\t").join(
            sample_fragment() + sample_fragment() + sample_fragment()
        )
        for _ in range(70)
    ]


@pytest.mark.parametrize("window", [2, 4, 13])
def test_overlapping_passages_match_brute_force(spark, window):
    texts = generate_overlapping_texts(window)
    assert_matches_brute_force(spark, texts + texts[:5] + EDGE_CASE_TEXTS * 2, window)


def test_node_hash_collisions_do_not_affect_result(spark, monkeypatch):
    original_hashes = arrays.sequence_hashes

    def colliding_hashes(columns):
        return (
            original_hashes(columns)
            if len(columns) == 2
            else original_hashes(columns) % 97
        )

    monkeypatch.setattr(substrings, "sequence_hashes", colliding_hashes)
    assert_matches_brute_force(spark, generate_overlapping_texts(1), 13)


def test_window_boundaries_case_sensitivity_and_long_texts(spark):
    shared_words = numbered("s", 13)
    long_text = generate_text(1, 400_000)
    word_lists = [
        shared_words * 2,
        shared_words[:12],
        ["x", *shared_words, "y"],
        [word.upper() for word in shared_words],
    ]
    rows_by_id = assert_matches_brute_force(
        spark,
        [*map(" ".join, word_lists), long_text, f"new {long_text[-5000:]}", None, ""],
        13,
    )
    assert [rows_by_id[doc_id].n_removed for doc_id in range(4)] == [0, 0, 13, 0]
    assert [rows_by_id[doc_id].text for doc_id in (2, 4, 6, 7)] == [
        "x y",
        long_text,
        None,
        "",
    ]


def test_shared_passage_is_reported_as_single_span_with_source(spark):
    passage = numbered("p", 200)
    texts = [
        " ".join(numbered(f"a{n}_", 20 + n) + passage + numbered(f"z{n}_", 20))
        for n in range(40)
    ]
    assert_rows_equal(
        find_duplicate_spans(documents(spark, texts)),
        [(n, 20 + n, 220 + n, 0, 20) for n in range(1, 40)],
    )


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    text = generate_text(1, 30)
    rows = [(-5, text), (-5, text), (None, text), (2**62, text)]
    docs = with_conflicting_columns(documents(spark, rows), "spans", "start", "n_words")
    result = remove_duplicate_spans(docs).select(
        "doc_id", "text", "n_words", "n_removed", "spans", "start"
    )
    assert_rows_equal(
        result, [(-5, text, 30, 0, "mine", "mine"), (2**62, "", 30, 30, "mine", "mine")]
    )


def test_empty_input(spark):
    assert remove_duplicate_spans(documents(spark, [])).collect() == []
