"""Integration tests for the loaders and their downstream jobs, including failure recovery."""

import itertools

import pytest

from tests.support import (
    assert_rows_equal,
    at,
    get_data_file_mtimes,
    day,
    fail,
    item,
    make_quote,
    table,
    tick,
)
from tickpress.operators.mentions import CompanyMatcher
from tickpress.operators.messages import decode_messages
from tickpress.plans import chains, landing, loaders, market
from tickpress.plans.articles import write_enriched
from tickpress.sources.landing import read_landing_folder, stream_landing_folder
from tickpress.sources.messages import JsonLinesFolder
from tickpress.streaming.landing import start_landing_ingestion
from tickpress.streaming.running import Run, await_query_termination

# The 09:59 bar is incomplete in the first poll and revised in the second. The 10:00 bar appears twice in one poll.
FIRST_POLL = [make_quote("15:59:30", "09:59", 2.0, "BRK/B")]
SECOND_POLL = [
    make_quote("16:05", *bar, "BRK/B")
    for bar in [("09:59", 9.0), ("10:00", 4.0), ("10:00", 3.0)]
]
EXPECTED_CLOSES = [("BRK/B", at("15:59"), 9.0), ("BRK/B", at("16:00"), 4.0)]


@pytest.fixture
def quotes(spark):
    return table(spark, "quote_polls", FIRST_POLL + SECOND_POLL)


@pytest.fixture
def places(tmp_path):
    return [f"{tmp_path}/{name}" for name in ("marks", "landing", "history", "bad")]


def read_close_prices(spark, history_path):
    return (
        landing.open_history_table(spark, history_path)
        .read()
        .select("company", "tick_time", "close_price")
    )


def test_retry_publishes_no_duplicates_and_backfill_corrects_history(
    spark, quotes, places, tmp_path, monkeypatch
):
    state_path, landing_path, history_path, _ = places
    topic = JsonLinesFolder(f"{tmp_path}/topic")
    sink = JsonLinesFolder(f"{tmp_path}/sink")
    run = Run(f"{tmp_path}/run")
    first_poll = table(spark, "quote_polls", FIRST_POLL)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(loaders, "save_marks", fail)
        chains.run_tick_pipeline(
            first_poll, state_path, landing_path, topic, sink, run, rehearse_retry=True
        )
    assert topic.read(spark).count() == 1
    chains.run_tick_pipeline(quotes, state_path, landing_path, topic, sink, run)
    published_df = decode_messages(topic.read(spark)).select(
        "company_name", "close_price"
    )
    assert_rows_equal(published_df, [("BRK/B", close) for close in (2.0, 3.0, 4.0)])

    chains.sync_history(quotes, day(10), *places, run.part("watch"))
    assert_rows_equal(read_close_prices(spark, history_path), EXPECTED_CLOSES)
    mtimes_before = get_data_file_mtimes(tmp_path / "history")
    chains.sync_history(quotes, day(10), *places, run.part("another watch"))
    assert get_data_file_mtimes(tmp_path / "history") == mtimes_before


@pytest.mark.parametrize(
    "order", list(itertools.permutations(["watch", "ingest", "merge"]))[1::2]
)
def test_history_is_independent_of_writer_order(spark, quotes, places, tmp_path, order):
    state_path, landing_path, history_path, errors_path = places
    loaders.backfill(
        quotes,
        day(10),
        loaders.get_backfill_state_path(spark, state_path),
        landing_path,
    )
    loaders.load_increment(quotes, state_path, landing_path)
    batch_df = read_landing_folder(spark, landing_path)
    stream_df = stream_landing_folder(spark, landing_path)
    writers = {
        "watch": lambda: await_query_termination(
            start_landing_ingestion(
                stream_df, history_path, errors_path, Run(f"{tmp_path}/run")
            )
        ),
        "ingest": lambda: landing.ingest(batch_df, history_path, errors_path),
        "merge": lambda: landing.merge_into_history(batch_df, history_path),
    }
    for name in order:
        writers[name]()
    assert_rows_equal(read_close_prices(spark, history_path), EXPECTED_CLOSES)


def test_ticker_onboarding_completes_on_rerun_after_failure(
    spark, rules, places, monkeypatch
):
    state_path, landing_path, history_path, _ = places
    spark.sql("CREATE DATABASE following")
    tables = chains.MarketTables(
        *(f"following.{name}" for name in ("enriched", "joined", "media", "financial"))
    )
    landing.open_history_table(spark, history_path).overwrite(
        table(spark, "tick_history", [tick("10:00")])
    )
    loaders.save_marks(table(spark, "load_marks", [("A", "unreadable")]), state_path)
    alpha_matcher = CompanyMatcher(
        rules.matcher.patterns.filter("company_alias = 'ALPHA'")
    )
    write_enriched(
        table(spark, "rss_items", [item("Alpha and Beta: good")]),
        alpha_matcher,
        rules.scorer,
        tables.enriched,
    )
    quotes = table(
        spark,
        "quote_polls",
        [
            make_quote("16:00", "09:59", company=company)
            for company in ("A", "B", "OTHER")
        ],
    )

    def run_onboarding():
        return chains.onboard_tickers(
            rules.matcher.patterns, rules.aliases, quotes, day(10), *places[:3], tables
        )

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(market, "write_joined", fail)
        run_onboarding()
    assert_rows_equal(run_onboarding(), zip(["B", "B2", "D"]))
    assert_rows_equal(
        read_close_prices(spark, history_path),
        [("A", at("10:00"), 1.0), ("B", at("15:59"), 1.0)],
    )
    assert_rows_equal(
        spark.table(tables.media).select("company", "mean_sentiment"),
        [("A", 0.5), ("B", 0.5)],
    )
    initial_watermarks = [(company, "1000-01-01 00:00:00") for company in ("B2", "D")]
    assert_rows_equal(
        loaders.read_watermarks(spark, state_path),
        [("A", "unreadable"), ("B", "2024-01-09 15:59:00"), *initial_watermarks],
    )
