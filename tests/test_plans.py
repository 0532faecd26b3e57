"""Test the physical plan properties that let queries scale to large and skewed data."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import at, day, table, tick
from tickpress.operators.bars import build_daily_bars
from tickpress.operators.market_news import join_articles_to_bars
from tickpress.operators.quotes import select_latest_daily_polls
from tickpress.queries import catalogue
from tickpress.session import settings
from tickpress.sinks.tables import FolderTable

# Disable broadcast joins and lower the AQE thresholds so that a few megabytes behave like a large dataset.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_single_day_query_pushes_down_filters_and_prunes_columns(
    spark, data_root, plan_of
):
    plan = plan_of(
        catalogue()["mention_ranking_for_day"](spark, f"{data_root}/sf0.001")
    )
    assert (
        "EqualTo(trade_date,2024-01-09)" in plan
        and "EqualTo(feed_day,2024-01-09)" in plan
    )
    assert "volume" not in plan and "fetched_at" not in plan


@pytest.mark.parametrize(
    "name", ["daily_ohlc_bars", "history_window_stats", "approx_tick_move_quantiles"]
)
def test_ticks_are_partially_aggregated_before_single_shuffle(
    spark, data_root, plan_of, name
):
    plan = plan_of(catalogue()[name](spark, f"{data_root}/sf0.001"))
    assert plan.count(") Exchange") == 1 and "partial_" in plan


@pytest.mark.parametrize(
    ("name", "scorings"),
    [
        ("article_sentiment", 1),
        ("rule_based_sentiment", 1),
        ("sentiment_word_drivers", 1),
        ("top_mentioned_per_day", 1),
        ("price_stability_box_summary", 0),
    ],
)
def test_cleaning_udf_runs_once_and_unused_scoring_is_pruned(
    spark, data_root, plan_of, name, scorings
):
    plan = plan_of(catalogue()[name](spark, f"{data_root}/sf0.001"))
    assert (
        plan.count(") ArrowEvalPython")
        == plan.count("clean(")
        == plan.count("rss_items.parquet")
        == 1
    )
    assert plan.count("hash(lambda") == scorings
    assert not re.search("BatchEvalPython|CartesianProduct|NestedLoop", plan)


def test_skew_join_splits_hot_company_day(spark, rules, plan_of):
    bars_df = build_daily_bars(
        table(spark, "tick_history", [tick("10:00"), tick("10:00", company="B")])
    )
    enriched_df = spark.range(50_000, numPartitions=8).select(
        F.sha1(F.col("id").cast("string")).alias("description"),
        (F.col("id") % 10 > 0).cast("int").alias("is_ALPHA_mentioned"),
        F.when(F.col("id") >= 0, day(9)).alias("feed_day"),
    )
    with settings(spark, LARGE_DATA_CONF):
        joined_df = join_articles_to_bars(bars_df, enriched_df, rules.aliases)
        assert len(joined_df.collect()) == 45_001
    assert "skew=true" in plan_of(joined_df)


def test_skew_join_splits_hot_poll(spark, plan_of):
    hot_poll_df = table(
        spark, "quote_polls", [("A", at("20:00"), "2024-01-09 10:00:00-05:00")] * 8
    ).repartition(8)
    quotes_df = hot_poll_df.withColumn(
        "volume", F.explode(F.sequence(F.lit(1), F.lit(5_000)))
    )
    with settings(spark, LARGE_DATA_CONF):
        latest_polls_df = select_latest_daily_polls(quotes_df, day(1), day(20))
        assert len(latest_polls_df.collect()) == 40_000
    assert "skew=true" in plan_of(latest_polls_df)


def test_write_splits_skewed_partition_and_coalesces_small_partition(spark, tmp_path):
    skewed_df = spark.range(100_000, numPartitions=8).withColumn(
        "part", F.least(F.col("id") % 1000, F.lit(5))
    )
    with settings(spark, LARGE_DATA_CONF):
        FolderTable(spark, str(tmp_path), ("part",)).overwrite(skewed_df)
    assert len(list(tmp_path.glob("part=0/part-*"))) == 1
    assert len(list(tmp_path.glob("part=5/part-*"))) >= 4
