"""Tests for data quality audits of the tick history, the tick topic and the loader's watermarks."""

import datetime as dt
import random
from collections import defaultdict

from tests.support import assert_rows_equal, at, day, make_df, table, tick
from tickpress.operators import audits


def test_counts_defects_per_row_and_conflicts_per_timestamp(spark):
    ticks = [
        *[tick("10:00")] * 3,
        *[tick("10:01", 0.0, close_price=None)] * 2,
        tick("10:01", volume=-1),
        tick("10:02", low_price=2.0, high_price=None),
        tick("2024-01-10 00:30", trade_date=day(9)),
        *[tick(None, price, trade_date=day(9)) for price in (1.0, 2.0)],
        tick("10:00", company=None, trade_date=None),
    ]
    expected = [("A", day(9), 10, 3, 3, 3, 1, 3, 1), (None, None, 1, 0, 0, 0, 0, 0, 0)]
    assert_rows_equal(
        audits.count_history_defects(table(spark, "tick_history", ticks)), expected
    )


def test_interval_of_exactly_five_minutes_is_not_a_gap(spark):
    times = [
        "10:01",
        "10:06",
        "10:06",
        "10:11:00.5",
        "10:12",
        "13:00",
        "2024-01-10 09:00",
    ]
    expected = [
        ("A", day(9), at("10:06"), at("10:11:00.5"), 300),
        ("A", day(9), at("10:12"), at("13:00"), 10080),
    ]
    assert_rows_equal(
        audits.find_tick_gaps(table(spark, "tick_history", map(tick, times))), expected
    )


def test_late_tick_audit_matches_sequential_replay(spark):
    rng = random.Random(2)
    offset = -(2**41)
    ticks = []
    for minute in range(400):
        offset += rng.choice([1, 1, 1, 2**15, 2**17, 2**39])
        event_time = at("08:00") + dt.timedelta(
            minutes=minute - rng.choice([0, 0, 6, 11, 30, 90])
        )
        ticks.append((offset, rng.choice(["A", "B", None]), event_time))
    late_windows = defaultdict(list)
    max_event_time = None
    for _, company, event_time in ticks:
        window_end = event_time + dt.timedelta(minutes=5 - event_time.minute % 5)
        for delay in (1, 5, 15, 60):
            late_windows[company, delay].append(
                window_end
                if max_event_time
                and window_end <= max_event_time - dt.timedelta(minutes=delay)
                else None
            )
        max_event_time = max(max_event_time or event_time, event_time)
    expected = [
        (*key, len(ends), len(ends) - ends.count(None), len(set(ends) - {None}))
        for key, ends in late_windows.items()
    ]
    topic_df = make_df(
        spark,
        "msg_offset bigint, company_name string, tick_time timestamp_ntz",
        reversed(ticks),
    )
    assert_rows_equal(audits.audit_late_ticks(topic_df), expected)


def test_reconciliation_covers_only_streamed_dates(spark):
    closes = [
        ("10:00", 1.0),
        ("10:00", 2.0),
        ("10:01", None),
        ("10:02", None),
        ("10:03", 1.0),
    ]
    schema = "company_name string, tick_time timestamp_ntz, close_price double"
    streamed_df = make_df(
        spark, schema, [("A", at(time), close) for time, close in closes]
    )
    stored_ticks = [
        tick("10:00", 2.0),
        tick("10:01", None),
        tick("10:02"),
        tick("10:00", company="B"),
        tick("2024-01-08"),
    ]
    expected = [("A", day(9), 2, 1, 1, 0), ("B", day(9), 0, 0, 0, 1)]
    assert_rows_equal(
        audits.reconcile_ticks(streamed_df, table(spark, "tick_history", stored_ticks)),
        expected,
    )


def test_check_load_freshness(spark):
    watermarks = {
        "A": at("10:00"),
        "B": at("11:00"),
        "C": at("12:00"),
        "D": "1000-01-01 00:00:00",
        "E": at("10:00"),
    }
    ticks = [
        tick(time, company=company)
        for company in "ABCDF"
        for time in ("10:00", "11:00", "11:00", None)
    ]
    watermarks_df = table(
        spark,
        "load_marks",
        [(company, str(watermark)) for company, watermark in watermarks.items()],
    )
    report = audits.check_load_freshness(
        watermarks_df, table(spark, "tick_history", ticks)
    )
    expected = [
        ("A", 1, "behind"),
        ("B", 0, "current"),
        ("C", 0, "ahead"),
        ("E", 0, "no_history"),
    ]
    expected += [("D", 2, "never_loaded"), ("F", 2, "never_loaded")]
    assert_rows_equal(report.select("company", "ticks_after_mark", "status"), expected)
