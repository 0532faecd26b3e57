"""Tests for reports built on the analysis table."""

import itertools
import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, day, make_df, run_sql
from tickpress.operators import analysis
from tickpress.operators.bars import BAR_KEY
from tickpress.operators.correlations import compute_move_correlations
from tickpress.queries.market import sample_scatter_points
from tickpress.queries.market_sql import MEDIA_MARKET_ANALYSIS

MEDIA_COLUMNS = ["mention_count", "mean_sentiment"]


def make_analysis_df(spark, rows):
    """Build an analysis table from (company, day number, move, mentions, sentiment) rows. The open is always 100."""
    schema = "company string, trade_date date, close_open_difference double, mention_count long, mean_sentiment double"
    move = F.col("close_open_difference")
    prices = {
        "open_price": F.lit(100.0),
        "close_price": 100 + move,
        "high_min_difference": 2 * F.abs(move),
    }
    return make_df(
        spark, schema, [(company, day(n), *rest) for company, n, *rest in rows]
    ).withColumns(prices)


def split_spreads_and_media(df):
    return df.drop(*MEDIA_COLUMNS), df.select(*BAR_KEY, *MEDIA_COLUMNS).dropna()


def test_rankings_break_ties_by_company(spark):
    df = make_analysis_df(
        spark,
        [
            ("a", 1, None, 3),
            ("B", 1, None, 3),
            ("C", 1, None, 1),
            ("D", 1, None, 1),
            ("C", 2, 0, 5),
        ],
    )
    ranking = analysis.rank_by_mentions(df).select("company", "rank_no")
    assert_rows_equal(ranking, [("C", 1), ("D", 2), ("B", 3), ("a", 4), ("C", 1)])
    top_mentioned = analysis.get_top_mentioned(df).select(
        "rank_no", "company", "mention_share"
    )
    assert_rows_equal(
        top_mentioned,
        [(1, "B", 3 / 8), (2, "a", 3 / 8), (3, "C", 1 / 8), (1, "C", 1.0)],
    )


def test_scatter_summary(spark):
    df = make_analysis_df(
        spark, [("A", 1, 1.0, 1, 0.5), ("A", 2, 2.0, 2, 0.5), ("B", 1, None, 9, 0.1)]
    )
    expected = [
        ("mentions_vs_range", 2, 1.5, 3.0, 1.0),
        ("sentiment_vs_move", 2, 0.5, 1.5, None),
    ]
    assert_rows_equal(analysis.scatter_summary(analysis.scatter_points(df)), expected)


def test_move_equal_to_iqr_fence_is_not_an_outlier(spark):
    moves = {
        "A": [-3.0, 0.0, 1.0, 2.0, 5.5, None],
        "B": [4.0],
        "C": [None],
        "D": [1.0, 2.0],
    }
    df = make_analysis_df(
        spark,
        [
            (company, n, move)
            for company in moves
            for n, move in enumerate(moves[company])
        ],
    )
    expected = [
        ("A", 5, 0.0, 1.0, 2.0, -3.0, 2.0, 1),
        ("B", 1, *[4.0] * 5, 0),
        ("D", 2, 1.25, 1.5, 1.75, 1.0, 2.0, 0),
    ]
    assert_rows_equal(analysis.compute_box_plot_stats(df), expected)
    assert_rows_equal(
        analysis.box_outliers(df), [("A", day(4), 5.5, -3.0, 5.0, "high", None, None)]
    )


def test_days_without_mentions_are_classified_as_quiet(spark):
    df = make_analysis_df(
        spark,
        [("A", 1, -3.0, 4, 0.0), ("A", 2, 1.0, 2, 0.0), ("A", 3, None), ("B", 1, None)],
    )
    expected = [
        ("A", "busy", 1, 4.0, 6.0, 3.0),
        ("A", "quiet", 2, 1.0, 2.0, 1.0),
        ("B", "quiet", 1, 0.0, None, None),
    ]
    assert_rows_equal(
        analysis.compare_volatility_by_coverage(*split_spreads_and_media(df)), expected
    )


def test_positive_lag_means_sentiment_leads_price(spark):
    sentiments = [0.1, 0.9, 0.2, 0.5]
    df = make_analysis_df(
        spark,
        [
            ("A", 3 * n, move, 1, sentiments[n])
            for n, move in enumerate([None, *sentiments[:-1]])
        ],
    )
    expected = [
        ("A", -1, 2, None),
        ("A", 0, 3, statistics.correlation(sentiments[1:], sentiments[:-1])),
        ("A", 1, 3, 1.0),
    ]
    assert_rows_equal(
        analysis.compute_lead_lag_correlation(*split_spreads_and_media(df), max_lag=1),
        expected,
    )


def test_event_returns_are_market_adjusted(spark):
    rows = [(company, n, 10.0 * n) for company in "XYZ" for n in (1, 2, 5)]
    rows += [
        ("A", 1, 11.0),
        ("A", 2, 24.0, 1, 0.5),
        ("A", 5, 48.0),
        ("B", 2, 22.0, 1, 0.2),
        ("C", 5, 45.0, 1, -0.05),
    ]
    expected = [
        ("positive", -1, 1, 1.0, None),
        ("positive", 0, 2, 3.0, 1.0),
        ("positive", 1, 1, -2.0, None),
    ]
    expected += [
        ("neutral", -1, 0, None, None),
        ("neutral", 0, 1, -5.0, None),
        ("neutral", 1, 0, None, None),
    ]
    assert_rows_equal(
        analysis.compute_event_returns(
            *split_spreads_and_media(make_analysis_df(spark, rows)), max_lag=1
        ),
        expected,
    )


@pytest.mark.parametrize("block_size", [2, 200])
def test_blockwise_correlation_returns_each_pair_once(spark, block_size):
    rng = random.Random(6)
    moves = {
        company: {n: rng.gauss(0, 1) for n in rng.sample(range(12), 8)}
        for company in "ABCDEFGabcÉ～📈"
    }
    moves["FLAT"] = dict.fromkeys(range(11), 0.1) | {11: 5.0}
    expected = []
    for a, b in itertools.combinations(sorted(moves), 2):
        common_days = moves[a].keys() & moves[b].keys()
        x, y = ([moves[company][n] for n in common_days] for company in (a, b))
        if len(common_days) >= 5:
            has_variance = len(set(x)) > 1 and len(set(y)) > 1
            expected.append(
                (
                    a,
                    b,
                    len(common_days),
                    statistics.correlation(x, y) if has_variance else None,
                )
            )
    df = make_analysis_df(
        spark,
        [(company, n, move) for company in moves for n, move in moves[company].items()],
    )
    assert_rows_equal(compute_move_correlations(df, block_size=block_size), expected)


def test_stratified_sample_is_uniform_and_deterministic(spark):
    df = make_analysis_df(
        spark,
        [(f"C{company}", n) for company in range(200) for n in range(40)]
        + [("FEW", 1)],
    )
    sample = analysis.sample_stratified(df).collect()
    assert_rows_equal(
        analysis.sample_stratified(df.repartition(5).orderBy(F.desc("trade_date"))),
        sample,
    )
    assert set(analysis.sample_stratified(df, seed=1).collect()) != set(sample)
    assert Counter(row.weight for row in sample) == {4.0: 2000, 1.0: 1}
    samples_per_day = Counter(row.trade_date for row in sample)
    assert len(samples_per_day) == 40 and all(
        25 <= count <= 75 for count in samples_per_day.values()
    )


def test_sampled_points_are_subset_of_analysis_table(spark, data_root):
    sample = sample_scatter_points(spark, f"{data_root}/sf0.01")
    all_rows = (
        run_sql(f"{data_root}/sf0.01", MEDIA_MARKET_ANALYSIS)
        .select(sample.columns[:-1])
        .to_pylist()
    )
    sampled_by_key = {row[:2]: row for row in sample.collect()}
    expected = [
        tuple(row.values())
        for row in all_rows
        if (row["company"], row["trade_date"]) in sampled_by_key
    ]
    assert_rows_equal([row[:-1] for row in sampled_by_key.values()], expected)
    stratum_sizes = Counter(row["company"] for row in all_rows)
    assert Counter(company for company, _ in sampled_by_key) == {
        company: min(size, 10) for company, size in stratum_sizes.items()
    }
