"""Tests for the price and news jobs: the joined table, aggregates, rebuild pipeline and as-of joins."""

import datetime as dt
import random

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_rows_equal,
    at,
    make_csv_line,
    get_data_file_mtimes,
    day,
    fail,
    make_df,
    item,
    make_landing_file,
    table,
    tick,
)
from tickpress.operators.articles import enrich_articles
from tickpress.operators.bars import build_daily_bars, add_price_spreads
from tickpress.operators.market_news import (
    roll_forward_to_next_session,
    add_price_reactions,
)
from tickpress.plans import market
from tickpress.plans.rebuild import rebuild_tables

TICKS = [
    *(tick("10:00", 1.0, company) for company in ("A", "B", "B2", "D", "Z", None)),
    tick("11:00", 3.0),
    tick("2024-01-05 10:00"),
    tick("2024-01-15 10:00"),
]
ITEMS = [
    item("Alpha and Beta are good, alpha most", "both"),
    item("Alpha and Beta are good, alpha most", "both", fetched_at=at("13:00")),
    item("Alpha and Gamma", "neutral"),
    item("Alpha is bad", "early", feed_day=day(5)),
    item("Alpha is great", "weekend", feed_day=day(13)),
    item("Alpha is great", "after the last bar", feed_day=day(16)),
    item("Alpha is great", "undated", feed_day=None),
]
EXPECTED_MEDIA = [("A", day(9), 0.25, 2), ("B", day(9), 0.5, 1), ("B2", day(9), 0.5, 1)]


@pytest.fixture
def ticks(spark):
    return table(spark, "tick_history", TICKS)


@pytest.fixture
def items(spark):
    return table(spark, "rss_items", ITEMS)


def test_joined_table_aggregates_and_analysis_end_to_end(
    spark, rules, ticks, items, tmp_path
):
    joined_path = tmp_path / "joined"
    media_path = f"{tmp_path}/media"
    financial_path = f"{tmp_path}/financial"
    enriched_df = enrich_articles(items, rules.matcher, rules.scorer)
    joined_df = market.write_joined(
        ticks, enriched_df, rules.aliases, str(joined_path)
    ).read()
    with_news = [(company, day(9), "both", 0) for company in ("A", "B", "B2")] + [
        ("A", day(9), "neutral", 1)
    ]
    without_news = [(company, day(9), None, None) for company in ("D", "Z", None)] + [
        ("A", day(15), None, None)
    ]
    assert_rows_equal(
        joined_df.select("company", "trade_date", "link", "is_GAMMA_mentioned"),
        with_news + without_news,
    )
    [part_file] = (
        joined_path / "partition_by_date=2024-01-09" / "partition_by_company=B"
    ).glob("part-*")
    assert pq.ParquetFile(part_file).read(["company", "trade_date"]).to_pylist() == [
        {"company": "B", "trade_date": day(9)}
    ]

    market.write_aggregates(joined_df, media_path, financial_path)
    assert_rows_equal(
        market.open_aggregate_table(spark, media_path).read(), EXPECTED_MEDIA
    )
    assert_rows_equal(
        market.open_aggregate_table(spark, financial_path).read(),
        add_price_spreads(build_daily_bars(ticks, day(8))),
    )
    analysis_df = market.read_analysis(spark, financial_path, media_path).select(
        "company", "close_open_difference", "mention_count"
    )
    assert_rows_equal(analysis_df, [("A", 2.0, 2), ("B", 0.0, 1), ("B2", 0.0, 1)])


def test_bars_without_news_can_share_a_partition(rules, ticks, items, tmp_path):
    enriched_df = enrich_articles(items, rules.matcher, rules.scorer)
    joined_df = market.write_joined(
        ticks, enriched_df, rules.aliases, str(tmp_path), pool_newsless=True
    ).read()
    assert_rows_equal(
        joined_df.filter("partition_by_company IS NULL").select("company"),
        zip(["A", "D", "Z", None]),
    )
    assert len(get_data_file_mtimes(tmp_path / "partition_by_date=2024-01-09")) == 4


def test_write_joined_days_overwrites_only_the_date_range(
    rules, ticks, items, tmp_path
):
    enriched_df = enrich_articles(items, rules.matcher, rules.scorer)
    joined_path = f"{tmp_path}/joined"
    market.write_joined(ticks, enriched_df.limit(0), rules.aliases, joined_path)
    last_partition = tmp_path / "joined" / f"partition_by_date={day(15)}"
    filtered_ticks_df = ticks.filter("company = 'A'")
    mtimes_before = get_data_file_mtimes(last_partition)
    joined_table = market.write_joined_days(
        filtered_ticks_df, enriched_df, rules.aliases, joined_path, day(9), day(10)
    )
    assert_rows_equal(
        joined_table.read(),
        market.write_joined(
            filtered_ticks_df, enriched_df, rules.aliases, f"{tmp_path}/whole"
        ).read(),
    )
    assert get_data_file_mtimes(last_partition) == mtimes_before


def test_refresh_media_deduplicates_and_preserves_other_partitions(
    spark, rules, ticks, items, tmp_path
):
    market.write_media_from_items(items, ticks, rules, str(tmp_path), since=day(1))
    mtimes_before = get_data_file_mtimes(tmp_path / f"trade_date={day(5)}")
    new_items_df = table(
        spark,
        "rss_items",
        [ITEMS[0], item("Alpha: great"), item("Alpha: bad", feed_day=day(15))],
    )
    for _ in range(2):
        stored_df = market.refresh_media(
            new_items_df,
            items.union(new_items_df),
            ticks,
            rules,
            str(tmp_path),
            since=day(1),
        ).read()
    assert_rows_equal(
        stored_df,
        [
            ("A", day(5), -0.5, 1),
            ("A", day(9), 0.5, 3),
            *EXPECTED_MEDIA[1:],
            ("A", day(15), -0.5, 1),
        ],
    )
    assert get_data_file_mtimes(tmp_path / f"trade_date={day(5)}") == mtimes_before


def test_rebuild_resumes_after_last_completed_stage(
    spark, rules, ticks, items, tmp_path, monkeypatch
):
    files_df = table(
        spark,
        "tick_files",
        [
            make_landing_file(
                "online/A/1.csv", make_csv_line("11:00", 5), make_csv_line("2024-01-13")
            )
        ],
    )

    def run_rebuild(run_id: str):
        analysis_df = rebuild_tables(
            files_df, ticks, items, rules, str(tmp_path), run_id
        )
        return analysis_df.select(
            "company", "trade_date", "close_open_difference", "mention_count"
        )

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(market, "write_joined", fail)
        run_rebuild("first")
    completed_files = get_data_file_mtimes(tmp_path).items()
    # Simulate the job being killed while recording the last stage's progress.
    (tmp_path / "_progress.json").write_text("")
    expected = [
        ("A", day(9), 4.0, 2),
        ("A", day(13), 0.0, 1),
        ("B", day(9), 0.0, 1),
        ("B2", day(9), 0.0, 1),
    ]
    assert_rows_equal(run_rebuild("first"), expected)
    assert completed_files < get_data_file_mtimes(tmp_path).items()
    assert_rows_equal(run_rebuild("second"), expected)
    assert completed_files.isdisjoint(get_data_file_mtimes(tmp_path).items())


def test_rebuild_validates_inputs_before_writing(spark, rules, ticks, items, tmp_path):
    with pytest.raises(ValueError, match="feed items: link"):
        rebuild_tables(
            table(spark, "tick_files", []),
            ticks,
            items.drop("link"),
            rules,
            str(tmp_path),
            "run",
        )
    assert not list(tmp_path.iterdir())


def test_weekend_news_rolls_forward_to_next_trading_session(rules, ticks, items):
    actual_df = roll_forward_to_next_session(
        rules.daily_media(items), add_price_spreads(build_daily_bars(ticks))
    ).filter("company = 'A'")
    expected = [
        (day(5), 1, 0, -0.5, 0.0),
        (day(9), 2, 0, 0.25, 2.0),
        (day(15), 1, 1, 1.0, 0.0),
    ]
    assert_rows_equal(actual_df.drop("company"), expected)


def test_price_reactions_match_brute_force_search(spark):
    rng = random.Random(5)
    half_hour = dt.timedelta(minutes=30)
    event_times = [at("20:00") + dt.timedelta(minutes=10 * step) for step in range(60)]
    prices = [None, 0.0, *map(float, range(1, 9))]
    tick_times = [
        time + dt.timedelta(seconds=offset)
        for time in event_times
        for offset in (-0.5, 0, 0, 0.000001, 0.5)
    ]
    ticks = [
        (rng.choice("AAAAB"), rng.choice(tick_times), rng.choice(prices))
        for _ in range(300)
    ]
    events = [(company, time) for company in "ABC" for time in event_times]

    def get_last_close(company, as_of):
        recent_ticks = (
            row
            for row in ticks
            if row[0] == company and row[2] and as_of - half_hour < row[1] <= as_of
        )
        return max(recent_ticks, default=[None])[-1]

    expected = []
    for company, time in events:
        before = get_last_close(company, time + 2 * half_hour)
        after = get_last_close(company, time + 3 * half_hour)
        expected.append(
            (company, time, before, after, before and after and after - before)
        )
    history_df = table(
        spark,
        "tick_history",
        [tick(str(time), price, company) for company, time, price in ticks],
    )
    assert_rows_equal(
        add_price_reactions(
            make_df(spark, "company string, published_at timestamp_ntz", events),
            history_df,
        ),
        expected,
    )
