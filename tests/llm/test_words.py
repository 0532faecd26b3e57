from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    ascii_lower,
    split,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df
from tests.test_plans import LARGE_DATA_CONF
from tickpress import session
from tickpress.llm.arrays import lengths_to_row_indices
from tickpress.llm.corpus import (
    build_corpus,
    split_by_id_bitmap,
    join_skewed_aggregate,
    with_prefix_sum,
)
from tickpress.llm.frequencies import MAX_COUNT, map_with_repeated_ngrams
from tickpress.llm.words import (
    TokenizedTexts,
    block_slices,
    excerpt,
    word_count,
    word_frequencies,
)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_TEXTS) | st.text(" \t\n\x00aAé ", max_size=60),
        max_size=8,
    )
)
def test_tokenization_matches_regex_without_hash_collisions(texts):
    column = pa.array(texts, pa.string())
    words = TokenizedTexts(column, fold=True)
    expected = [word for text in texts for word in split(ascii_lower(text))]
    assert words.counts.tolist() == [len(split(text)) for text in texts]
    assert [words.span(i, i + 1).decode() for i in range(len(expected))] == expected
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))
    assert dict(
        zip(*(array.to_pylist() for array in word_frequencies(column)))
    ) == Counter(expected)


def test_long_word_hash_depends_on_every_byte():
    variants = ["a" * i + "b" + "a" * (69 - i) for i in range(70)] + [
        "a" * length for length in range(1, 70)
    ]
    assert len(set(TokenizedTexts(pa.array(variants)).hashes())) == len(variants)


def test_block_slices_cover_all_texts_without_splitting_any():
    texts = pa.array(["a" * 4000, None, "b" * 2000, "c" * 50_000, "d"])
    assert block_slices(texts, 5000) == [slice(0, 3), slice(3, 4), slice(4, 5)]


def test_excerpt_preserves_whitespace_in_retained_text(spark):
    spans = [{"start": 1, "end": 3}, {"start": 2, "end": 4}]
    schema = "text string, spans array<struct<start: long, end: long>>"
    df = make_df(spark, schema, [(" a\nb c\td e\n\nf ", spans), (" g ", None)])
    result = df.select(
        *(
            excerpt(F.col("text"), F.col("spans"), keep)["text"]
            for keep in (True, False)
        )
    )
    assert_rows_equal(result, [("b c\td", "a\ne\n\nf"), ("", " g ")])


def test_word_count_handles_invalid_utf8(spark):
    # The input is intentionally invalid UTF-8.
    assert (
        spark.range(1)
        .select(word_count(F.lit(b"a \xff\xfe b").cast("string")))
        .first()[0]
        == 3
    )


def test_build_corpus_deduplicates_by_doc_id(spark):
    rows = [(1, "a"), (1, "b"), (1, "b"), (1, None), (None, "c"), (2, None)]
    corpus = build_corpus(with_conflicting_columns(documents(spark, rows), "rank"))
    assert_rows_equal(
        corpus.rows.select("doc_id", "text", "rank"),
        [(1, "b", "mine"), (2, None, "mine")],
    )
    assert corpus.n_docs == 2


@pytest.mark.parametrize(("bitmap_rows", "passed"), [(1 << 20, 3), (1, 60)])
def test_id_bitmap_has_no_false_negatives(spark, monkeypatch, bitmap_rows, passed):
    monkeypatch.setattr("tickpress.llm.corpus.BITMAP_ROWS", bitmap_rows)
    docs = spark.range(-640, 640).toDF("doc_id")
    candidates, excluded = (
        set(collect_by_id(df))
        for df in split_by_id_bitmap(docs, docs.filter("abs(doc_id) < 2"))
    )
    assert (
        candidates >= {-1, 0, 1}
        and len(candidates) == passed
        and excluded == set(range(-640, 640)) - candidates
    )


def test_join_skewed_aggregate_splits_skewed_partition(spark, capsys):
    df = spark.range(60_000, numPartitions=8).withColumn(
        "key", F.least(F.col("id") % 1000, F.lit(100))
    )
    with session.settings(spark, LARGE_DATA_CONF):
        joined = join_skewed_aggregate(df, df.groupBy("key").count(), "key")
        assert len(joined.collect()) == 60_000
    joined.explain()
    assert "skew=true" in capsys.readouterr().out


def test_prefix_sum_is_contiguous_per_key(spark):
    df = spark.range(500).withColumns(
        {"key": F.col("id") % 10 == 0, "value": F.col("id") % 7 + 1}
    )
    sorted_rows = (
        with_prefix_sum(df, "before", F.col("value"), "key", F.col("id"), 500)
        .orderBy("before")
        .collect()
    )
    running_totals = Counter()
    for row in sorted_rows:
        assert row.before == running_totals[row.key]
        running_totals[row.key] += row.value
    assert len(sorted_rows) == 500


def test_map_with_repeated_ngrams_provides_corpus_wide_counts(spark):
    def extract_ngrams(block):
        words = TokenizedTexts(block["text"])
        return (
            words.hashes(),
            lengths_to_row_indices(words.counts),
            block["doc_id"].to_numpy(),
        )

    def build_result(doc_ids, repeats):
        return pa.table(
            {"doc_id": doc_ids[repeats.marks], "uses": repeats.counts.astype(np.int64)}
        )

    docs = documents(
        spark,
        [
            (-1, "a b"),
            (0, "b c"),
            (1, None),
            (2, "b c d"),
            (3, "e " * 70_000),
            (4, "e"),
        ],
    )
    counts = map_with_repeated_ngrams(
        docs.select("doc_id", "text"),
        extract_ngrams,
        build_result,
        "doc_id long, uses long",
        10,
    )
    assert_rows_equal(
        counts.distinct(),
        [(-1, 3), (0, 3), (0, 2), (2, 3), (2, 2), (3, MAX_COUNT), (4, MAX_COUNT)],
    )
