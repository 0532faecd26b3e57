"""Tests for the incremental loader, the backfill loader and their watermarks."""

import datetime as dt
import random

import pytest

from tests.support import (
    assert_rows_equal,
    at,
    get_data_file_mtimes,
    day,
    fail,
    make_quote,
    table,
)
from tickpress.operators.landing import parse_landed_ticks, parse_landing_lines
from tickpress.operators.quotes import (
    NEVER_LOADED,
    extract_incremental_ticks,
    build_quote_time_mapping,
    find_revised_bars,
)
from tickpress.plans import loaders
from tickpress.sinks import landing as landing_sink
from tickpress.sources.landing import read_landing_folder


def make_polls_df(spark, *quotes):
    return table(spark, "quote_polls", quotes)


def read_landed_ticks(spark, landing_dir):
    ticks_df = parse_landed_ticks(
        parse_landing_lines(read_landing_folder(spark, str(landing_dir)))
    )
    return ticks_df.select("company", "tick_time", "close_price")


def test_quote_time_mapping(spark):
    valid_times = ["2024-01-09 09:31:00-05:00", "2024-01-09 19:00:00+05:30"]
    # Synthetic timestamps that cannot be parsed.
    invalid_times = [
        "2024-01-09 09:31:00",
        "2024-01-09T09:31:00-05:00",
        "2024-02-30 09:31:00-05:00",
    ]
    mapping_df = build_quote_time_mapping(
        make_polls_df(
            spark,
            *(make_quote("20:00", text) for text in valid_times * 2 + invalid_times),
        )
    )
    expected = [
        (valid_times[0], at("15:31"), day(9), at("14:31"), 60),
        (valid_times[1], at("2024-01-10 01:00"), day(10), at("13:30"), 690),
    ]
    assert_rows_equal(
        mapping_df.drop("company"),
        expected + [(text, None, None, None, None) for text in invalid_times],
    )


def test_incremental_ticks_match_sequential_poll_replay(spark):
    rng, quotes = random.Random(4), []
    for _ in range(600):
        polled_at = at("00:00") + dt.timedelta(hours=3 * rng.randrange(40))
        bar_time = polled_at - dt.timedelta(hours=rng.randrange(3, 30))
        quotes.append(
            make_quote(
                str(polled_at), f"{bar_time}+03:00", rng.random(), rng.choice("ABC")
            )
        )
    watermarks = {"A": at("2024-01-10 12:00")}
    expected = []
    for company, polled_at in sorted(
        {(row["company"], row["polled_at"]) for row in quotes}
    ):
        watermark = watermarks.setdefault(company, dt.datetime.min)
        for row in quotes:
            tick_time = at(row["bar_time"][:-6]) + dt.timedelta(hours=6)
            if (row["company"], row["polled_at"]) == (
                company,
                polled_at,
            ) and watermark < tick_time <= polled_at:
                expected.append((company, polled_at, tick_time, row["close_price"]))
                watermarks[company] = max(watermarks[company], tick_time)
    watermarks_df = table(
        spark, "load_marks", [("A", "2024-01-10 12:00:00"), ("B", "unreadable")]
    )
    actual_df = extract_incremental_ticks(make_polls_df(spark, *quotes), watermarks_df)
    assert_rows_equal(
        actual_df.select("company", "polled_at", "tick_time", "close_price"), expected
    )


def test_incremental_ticks_use_utc_offset_when_shift_is_none(spark):
    polls_df = make_polls_df(
        spark, make_quote("14:31", "09:31"), make_quote("14:31", "09:32")
    )
    assert_rows_equal(
        extract_incremental_ticks(
            polls_df, table(spark, "load_marks", []), shift=None
        ).select("tick_time"),
        [(at("14:31"),)],
    )


def test_incremental_load_is_idempotent(spark, tmp_path):
    state_path = f"{tmp_path}/marks"
    landing_dir = tmp_path / "landing"
    first_batch = [
        make_quote("16:00", "09:59"),
        make_quote("16:00", "10:01"),
        make_quote("10:00", "09:30", company="EARLY"),
    ]
    second_batch = [
        make_quote("16:05", "09:59", 5.0),
        make_quote("16:05", "10:01", 2.0),
        make_quote("16:05", "10:00", None, "^X=Y+Z"),
    ]
    loaders.load_increment(
        make_polls_df(spark, *first_batch), state_path, str(landing_dir)
    )
    assert_rows_equal(
        loaders.read_watermarks(spark, state_path),
        [("A", "2024-01-09 15:59:00"), ("EARLY", NEVER_LOADED)],
    )
    loaders.load_increment(
        make_polls_df(spark, *first_batch, *second_batch), state_path, str(landing_dir)
    )
    mtimes_before = get_data_file_mtimes(landing_dir)
    assert loaders.load_increment(
        make_polls_df(spark, *first_batch, *second_batch), state_path, str(landing_dir)
    ).isEmpty()
    assert (
        get_data_file_mtimes(landing_dir) == mtimes_before and len(mtimes_before) == 3
    )
    expected = [
        ("A", at("15:59"), 1.0),
        ("A", at("16:01"), 2.0),
        ("^X=Y+Z", at("16:00"), None),
    ]
    assert_rows_equal(read_landed_ticks(spark, landing_dir), expected)


@pytest.mark.parametrize(
    "step", ["stage_landing_files", "release_landing_files", "save_marks"]
)
def test_next_run_recovers_from_failed_load(spark, tmp_path, monkeypatch, step):
    state_path = f"{tmp_path}/marks"
    landing_dir = f"{tmp_path}/landing"
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(loaders, step, fail)
        loaders.load_increment(
            make_polls_df(spark, make_quote("16:00", "09:59")), state_path, landing_dir
        )
    assert loaders.read_watermarks(spark, state_path).isEmpty()
    published_files = get_data_file_mtimes(
        tmp_path / "landing" / "online" / "A"
    ).items()
    loaders.load_increment(
        make_polls_df(
            spark, make_quote("16:05", "09:59"), make_quote("16:05", "10:00")
        ),
        state_path,
        landing_dir,
    )
    assert_rows_equal(
        read_landed_ticks(spark, landing_dir),
        [("A", at("15:59"), 1.0), ("A", at("16:00"), 1.0)],
    )
    assert (
        published_files
        < get_data_file_mtimes(tmp_path / "landing" / "online" / "A").items()
    )


def test_special_character_tickers_and_multi_file_loads_round_trip(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(landing_sink, "TICKS_PER_FILE", 4)
    tickers = ["BRK/B", "A%2FB", "company=A", "_x", "..", "", "a b:c*", "日本"]
    quotes = [make_quote("20:00", "09:00", company=ticker) for ticker in tickers]
    quotes += [make_quote("20:00", f"09:{minute:02}") for minute in range(20)]
    landed_df = loaders.load_increment(
        make_polls_df(spark, *quotes), f"{tmp_path}/marks", f"{tmp_path}/landing"
    )
    assert_rows_equal(
        read_landed_ticks(spark, tmp_path / "landing"),
        landed_df.select("company", "tick_time", "close_price"),
    )
    assert (
        landed_df.count() == len(quotes)
        and 1 < len(get_data_file_mtimes(tmp_path / "landing" / "online" / "A")) <= 5
    )


def test_watermarks_advance_monotonically(spark, tmp_path):
    state_path = str(tmp_path)
    old_watermark = str(at("15:00"))
    new_watermark = str(at("16:00"))
    future_watermark = str(at("23:00"))
    loaders.save_marks(
        table(
            spark,
            "load_marks",
            [
                ("A", old_watermark),
                ("B", future_watermark),
                ("UNPOLLED", old_watermark),
            ],
        ),
        state_path,
    )
    polls_df = make_polls_df(
        spark,
        *(
            make_quote("16:00", bar_time, company=name)
            for name in "ABC"
            for bar_time in ("10:00", "10:01")
        ),
    )
    expected = [
        ("A", old_watermark, new_watermark, "advanced"),
        ("B", future_watermark, future_watermark, "unchanged"),
        ("C", NEVER_LOADED, new_watermark, "inserted"),
        ("UNPOLLED", old_watermark, old_watermark, "unchanged"),
    ]
    assert_rows_equal(loaders.advance_watermarks(polls_df, state_path), expected)
    expected_on_rerun = [
        (company, watermark, watermark, "unchanged")
        for company, _, watermark, _ in expected
    ]
    assert_rows_equal(
        loaders.advance_watermarks(polls_df, state_path), expected_on_rerun
    )


def test_backfill_loads_latest_poll_per_day_and_is_idempotent(spark, tmp_path):
    state_path = f"{tmp_path}/marks"
    landing_dir = tmp_path / "landing"
    quotes = [
        make_quote("2024-03-01", f"{day(day_num)} 19:00:00+09:00", 2.0)
        for day_num in (4, 5, 5, 32, 33)
    ]
    quotes += [
        make_quote("2024-02-01", f"{day(5)} 10:00:00+09:00"),
        make_quote("2024-04-01", f"{day(5)} unreadable"),
    ]
    for _ in range(2):
        landed_df = loaders.backfill(
            make_polls_df(spark, *quotes), "2024-02-02", state_path, str(landing_dir)
        )
    assert_rows_equal(landed_df.select("slice_day"), [(day(5),), (day(5),), (day(32),)])
    assert_rows_equal(
        read_landed_ticks(spark, landing_dir),
        [("A", at(f"{day(day_num)} 01:00"), 2.0) for day_num in (6, 6, 33)],
    )
    assert_rows_equal(
        loaders.read_watermarks(spark, state_path), [("A", "2024-02-02 01:00:00")]
    )
    headers = [
        (landing_dir / name).read_text().partition("\n")[0]
        for name in get_data_file_mtimes(landing_dir)
    ]
    assert headers == ["Time,Open,High,Low,Close,Volume,Dividends,Stock Splits"] * 2


def test_finds_revised_bars(spark):
    closes = {
        "09:30": [1.0, 1.0, 1.0],
        "09:31": [1.0, 2.0, 1.0],
        "09:32": [None, 3.0, 3.0],
    }
    quotes = [
        make_quote(f"16:0{poll}", bar_time, close)
        for bar_time in closes
        for poll, close in enumerate(closes[bar_time])
    ]
    quotes += [make_quote("16:00", "09:33", close) for close in (None, 4.0, 5.0)]
    revised_df = find_revised_bars(make_polls_df(spark, *quotes * 2)).select(
        "version_count", "poll_count", "first_close", "last_close"
    )
    assert_rows_equal(
        revised_df, [(2, 3, 1.0, 1.0), (2, 3, None, 3.0), (3, 1, 5.0, 5.0)]
    )
