import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows_equal, make_df
from tickpress.llm import search
from tickpress.llm.search import quantize, search_top_k


def make_vectors_df(spark, rows):
    return make_df(spark, "vec_id long, vector array<long>", rows)


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], start=1)
        )


@pytest.mark.parametrize(("largest", "lists"), [(1, 2), (1000, 3), (10**9, 2)])
def test_top_k_matches_brute_force_across_tiles(spark, monkeypatch, largest, lists):
    monkeypatch.setattr(search, "BLOCK_COMPONENTS", 300)
    vectors = (
        np.random.default_rng(largest)
        .integers(-largest, largest + 1, (300, 7))
        .tolist()
    )
    rows = list(enumerate([[0] * 7, *vectors, *vectors[:1] * 150]))
    assert_rows_equal(
        search_top_k(
            make_vectors_df(spark, rows[::5]), make_vectors_df(spark, rows), 6, lists
        ),
        brute_force_top_k(rows[::5], rows, 6),
    )


def test_finds_best_match_with_negative_score_that_tops_no_list(spark):
    rows = [
        *((n, [-1, -100]) for n in range(1, 6)),
        *((n, [-100, -1]) for n in range(6, 11)),
        (11, [-7, -8]),
    ]
    assert_rows_equal(
        search_top_k(
            make_vectors_df(spark, [(0, [1, 1])]), make_vectors_df(spark, rows), 1
        ),
        [(0, 1, 11, -15)],
    )


def test_handles_edge_case_vectors_duplicate_rows_and_conflicting_columns(spark):
    valid_rows = [(1, [1, 2]), (2, [3]), (3, []), (4, [1] * 5000)]
    dropped_rows = [
        (1, [1, 2]),
        (2, [0]),
        (None, [9]),
        (5, None),
        (6, [1, None]),
        (7, [2**40]),
    ]
    df = with_conflicting_columns(
        make_vectors_df(spark, valid_rows + dropped_rows), "score", "cutoff", "row"
    )
    assert_rows_equal(
        search_top_k(df, df), brute_force_top_k(valid_rows, valid_rows, 10)
    )


def test_includes_self_matches_when_skip_self_is_false(spark):
    df = make_vectors_df(spark, [(1, [2]), (2, [1])])
    assert_rows_equal(
        search_top_k(df, df, 1, skip_self=False), [(1, 1, 1, 4), (2, 1, 1, 2)]
    )


def test_quantize_floors_and_returns_null_for_non_finite_or_overflowing_values(spark):
    df = make_df(
        spark,
        "embedding array<float>",
        [([0.5, -0.0001, math.nan, math.inf, None, 1e30],)],
    )
    assert df.select(quantize(F.col("embedding"), 1024)).first()[0] == [
        512,
        -1,
        None,
        None,
        None,
        None,
    ]


def test_empty_input(spark):
    empty_df = make_vectors_df(spark, [])
    single_row_df = make_vectors_df(spark, [(1, [1])])
    assert (
        search_top_k(empty_df, single_row_df).collect()
        == search_top_k(single_row_df, empty_df).collect()
        == search_top_k(single_row_df, single_row_df).collect()
        == []
    )
