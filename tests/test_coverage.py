"""Tests for news coverage trends, company co-mentions and story clustering."""

import random

import pytest
from pyspark.sql import functions as F

from tests.support import (
    LOOKUP_TABLES,
    assert_rows_equal,
    at,
    day,
    make_df,
    item,
    run_sql,
    table,
    write_dataset,
)
from tickpress.operators import coverage
from tickpress.operators.components import connected_components
from tickpress.operators.stories import compute_story_spread
from tickpress.queries import coverage as queries
from tickpress.queries.inputs_sql import MENTIONS_CTES, build_query


def daily_media(spark, rows):
    """Build daily media aggregates for company A from (day number, mention count, mean sentiment) tuples."""
    schema = "company string, feed_day date, mention_count bigint, sentiment_sum double, mean_sentiment double"
    return make_df(
        spark,
        schema,
        [
            ("A", day(day_num), count, count * sentiment, sentiment)
            for day_num, count, sentiment in rows
        ],
    )


def test_spike_requires_full_week_and_more_than_twice_baseline(spark):
    counts = {1: 7, 7: 7, 8: 4, 9: 4, 30: 2, 40: 3}
    spikes_df = coverage.detect_mention_spikes(
        daily_media(spark, [(n, count, 0.0) for n, count in counts.items()]),
        F.lit(day(1)),
    )
    assert_rows_equal(
        spikes_df.select("feed_day", "baseline"), [(day(9), 11 / 7), (day(40), 0.0)]
    )


def test_sentiment_index_matches_reference_over_long_date_range(spark):
    rng = random.Random(7)
    rows = [
        (day_num, rng.randint(1, 9), rng.uniform(-1, 1))
        for day_num in [-100_000, *range(-900, 900, 7), 300_000]
    ]
    expected = []
    for current_day, _, _ in rows:
        weights = [
            (count * 0.5 ** ((current_day - day_num) / 3), sentiment)
            for day_num, count, sentiment in rows
            if day_num <= current_day
        ]
        total_weight = sum(weight for weight, _ in weights)
        expected.append(
            (
                "A",
                day(current_day),
                total_weight,
                sum(weight * sentiment for weight, sentiment in weights) / total_weight,
            )
        )
    assert_rows_equal(coverage.sentiment_index(daily_media(spark, rows)), expected)


def test_reach_approximates_distinct_links_across_days(spark, rules):
    mentions_df = spark.range(300_000).select(
        F.lit("ALPHA").alias("company_alias"),
        (F.col("id") % 100_000).cast("string").alias("link"),
        F.date_add(F.lit(day(1)), (F.col("id") % 7).cast("int")).alias("feed_day"),
    )
    [yearly_reach] = coverage.reach(
        coverage.build_reach_sketches(mentions_df, rules.aliases), F.year("feed_day")
    ).collect()
    assert (yearly_reach.mention_count, yearly_reach.approx_links) == (
        300_000,
        pytest.approx(100_000, rel=0.03),
    )


def test_weekly_reach_approximates_exact_counts_on_sample_data(spark, data_root):
    exact_sql = """
        SELECT company, date_trunc('week', feed_day)::DATE AS week, count(*) AS pairs, count(DISTINCT link) AS links
        FROM mentions JOIN articles USING (article_no) WHERE link IS NOT NULL AND feed_day IS NOT NULL GROUP BY ALL"""
    expected = {
        (row["company"], row["week"], row["pairs"]): pytest.approx(
            row["links"], rel=0.05, abs=2
        )
        for row in run_sql(
            f"{data_root}/sf0.01", build_query(*MENTIONS_CTES, exact_sql)
        ).to_pylist()
    }
    assert {
        row[:3]: row[3]
        for row in queries.approx_company_reach(spark, f"{data_root}/sf0.01").collect()
    } == expected


@pytest.fixture(scope="module")
def news_dir(tmp_path_factory):
    items = [
        *[item("Alpha Beta Gamma good good flat", "all")] * 2,
        item("Alpha  Beta bad", "pair"),
        item("<p>Alpha\nBeta bad </p>", "reprint", channel_code=None, feed_day=day(10)),
        item(None, "blank"),
    ]
    patterns = {
        "company_patterns": [*LOOKUP_TABLES["company_patterns"], ("OMEGA", "Omega")]
    }
    return write_dataset(
        tmp_path_factory.mktemp("news"), rss_items=items, **LOOKUP_TABLES | patterns
    )


def test_co_mentions_and_groups(spark, news_dir):
    pairs = [
        ("ALPHA", "BETA", 3, 1.0, -2 / 9),
        ("ALPHA", "GAMMA", 1, 1 / 3, 1 / 3),
        ("BETA", "GAMMA", 1, 1 / 3, 1 / 3),
    ]
    assert_rows_equal(queries.company_co_mentions(spark, news_dir), pairs)
    groups = [
        ("ALPHA", "BETA", "ALPHA", 3),
        ("BETA", "ALPHA", "ALPHA", 3),
        ("GAMMA", "ALPHA", "ALPHA", 3),
    ]
    assert_rows_equal(
        queries.company_news_groups(spark, news_dir),
        [*groups, ("OMEGA", None, "OMEGA", 1)],
    )


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (
            queries.channel_company_tone,
            [("wire", 2, -1 / 12, 2 / 3, -0.5), (None, 1, -0.5, 1.0, -1 / 12)],
        ),
        (
            queries.sentiment_word_drivers,
            [(1, "bad", 2, 2, -1.0), (2, "good", 2, 1, 1.0)],
        ),
        (
            queries.unique_story_aggregates,
            [(day(9), 2, 2, -1 / 12), (day(10), 1, 0, None)],
        ),
    ],
)
def test_coverage_queries_for_single_company(spark, news_dir, query, expected):
    assert_rows_equal(
        query(spark, news_dir).filter("company = 'A'").drop("company"), expected
    )


def test_story_spread_groups_edits_and_reprints(spark):
    early, noon = at("08:00"), at("12:00")
    items = [
        item("first  text", "z", fetched_at=early),
        item("<b>first</b> text", "edited", channel_code=None),
        item("second text", "edited"),
        item("second text", "reprint", channel_code="other"),
        item("Second text", "cased"),
        item("second text", None, fetched_at=at("07:00")),
        *(item(text, link) for text in ("<br/> ", None) for link in ("blank", "void")),
    ]
    expected = [(link, "z", early, 3, 2) for link in ("z", "edited", "reprint")]
    expected += [(link, link, noon, 1, 1) for link in ("cased", "blank", "void")]
    assert_rows_equal(compute_story_spread(table(spark, "rss_items", items)), expected)


def test_connected_components_of_path_and_star_spanning_many_chunks(spark):
    components = [range(600), range(1000, 1400), range(2000, 2001)]
    path, star, self_loop = components
    edges = [
        *zip(path, path[1:]),
        *((star[0], leaf) for leaf in star),
        (self_loop[0], self_loop[0]),
    ] * 2
    random.Random(8).shuffle(edges)
    labels_df = connected_components(
        make_df(spark, "a bigint, b bigint", edges), edges_per_chunk=100
    )
    actual = (
        labels_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .collect()
    )
    assert sorted(nodes for _, nodes in actual) == [
        list(component) for component in components
    ]
