"""Tests for OHLC bars, window aggregations and price series."""

import bisect
import random
import statistics

from tests.support import assert_rows_equal, at, day, run_sql, table, tick
from tickpress.functions.times import timestamp_ntz_literal
from tickpress.operators import bars, screening
from tickpress.queries.prices import approx_tick_move_quantiles


def history(spark, *ticks):
    return table(spark, "tick_history", ticks)


def test_open_and_close_are_selected_by_time_then_price(spark):
    ticks = history(
        spark,
        *[
            tick("16:00", 7.0),
            tick("16:00", None),
            tick("16:00", 6.0),
            tick("12:00", 0.0),
        ],
        *[tick("09:00", 5.0), tick("09:00", 4.0), tick("09:00", 4.0)],
        *[
            tick("09:00", 1.0, None),
            tick("09:00", None, None),
            tick("10:00", None, None),
        ],
        tick(None, 99.0, trade_date=day(9)),
        tick("17:00", 99.0, trade_date=None),
        tick("17:00", 3.0, trade_date=day(2)),
    )
    recent_bars = [
        ("A", day(9), 4.0, 7.0, 0.0, 7.0),
        (None, day(9), None, 1.0, 1.0, None),
    ]
    assert_rows_equal(
        bars.build_daily_bars(ticks), [*recent_bars, ("A", day(2), 3.0, 3.0, 3.0, 3.0)]
    )
    assert_rows_equal(
        bars.add_price_spreads(bars.build_daily_bars(ticks, day(9))),
        [(*recent_bars[0], 3.0, 7.0), (*recent_bars[1], None, 0.0)],
    )


def test_window_statistics(spark):
    ticks = history(
        spark,
        tick("10:00", 1.0, volume=5),
        tick("10:04:59.999999", 3.0, low_price=None, volume=-2),
        *[tick("10:05", 0.1)] * 21,
        tick("10:05", None, None, volume=None),
        tick(None),
    )
    assert sorted(
        map(tuple, bars.flatten_window(bars.compute_window_stats(ticks)).collect()),
        key=str,
    ) == [
        ("A", at("10:00"), at("10:05"), 1.0, 2, 1.0, 3.0, 3),
        ("A", at("10:05"), at("10:10"), 0.0, 21, 0.1, 0.1, 21),
        (None, at("10:05"), at("10:10"), None, 1, None, None, None),
    ]


def test_volatility_baselines_require_closed_windows_with_two_highs(spark):
    highs = {
        "10:00": 1.0,
        "10:01": 3.0,
        "10:05": 9.0,
        "10:06": None,
        "10:10": 1.0,
        "10:11": 50.0,
    }
    ticks = history(spark, *(tick(time, high) for time, high in highs.items()))
    assert_rows_equal(
        bars.compute_volatility_baselines(ticks, timestamp_ntz_literal(at("10:12"))),
        [("A", 1.0)],
    )


def test_returns_are_adjusted_for_splits_and_dividends(spark):
    ticks = history(
        spark,
        tick("2024-01-01 10:00", 100.0),
        *[tick("2024-01-02 10:00", 50.0, stock_splits=2.0)] * 2,
        tick("2024-01-05 10:00", 49.0, dividends=1.0),
        tick("2024-01-06 10:00", 0.0, stock_splits=5.0),
        tick("2024-01-07 10:00", 10.0, stock_splits=-1.0),
    )
    expected = [
        ("A", day(1), 1.0, 0.0, 10.0, None),
        ("A", day(2), 2.0, 0.0, 10.0, 1.0),
        ("A", day(5), 1.0, 1.0, 9.8, 1.0),
        ("A", day(6), 5.0, 0.0, None, None),
        ("A", day(7), 1.0, 0.0, 10.0, None),
    ]
    assert_rows_equal(bars.compute_adjusted_returns(ticks), expected)


def test_rolling_stability_skips_days_without_valid_prices(spark):
    closes = {1: 101.0, 2: 0.0, 3: 98.0, 9: 104.0, 10: 100.0}
    ticks = history(
        spark,
        *(
            tick(f"{day(n)} 10:00", 100.0, close_price=close)
            for n, close in closes.items()
        ),
    )
    expected = [
        ("A", day(1), 1.0, None, None),
        ("A", day(3), -2.0, None, None),
        ("A", day(9), 4.0, 1.0, statistics.pstdev([1, -2, 4])),
        ("A", day(10), 0.0, 2 / 3, statistics.pstdev([-2, 4, 0])),
    ]
    assert_rows_equal(
        bars.compute_rolling_stability(
            bars.add_price_spreads(bars.build_daily_bars(ticks)), days=3
        ),
        expected,
    )


def test_intraday_volume_is_deduplicated_by_tick_time(spark):
    ticks = history(
        spark,
        *[tick("10:00", 10.0, volume=3)] * 2,
        tick("10:00", 11.0, volume=2),
        tick("10:30", 20.0, volume=1),
        tick("10:59", 30.0, volume=-9),
        tick("11:00", 40.0, volume=None),
    )
    expected = [
        ("A", at("10:00"), 10.0, 30.0, 10.0, 30.0, 4, 12.5),
        ("A", at("11:00"), *[40.0] * 4, 0, None),
    ]
    assert_rows_equal(bars.build_intraday_bars(ticks), expected)


def test_screening_drops_invalid_ticks_and_spikes(spark):
    valid_ticks = [
        tick("10:00", 10.0),
        tick("10:05", 12.0, volume=None),
        tick("10:10", 11.0),
    ]
    spikes = [
        tick("09:00", 1.0),
        tick("10:07", 11.0, high_price=110.0),
        tick("16:00", 100.0),
    ]
    invalid_ticks = [
        tick("09:30", 0.0),
        tick("09:31", 10.0, open_price=None),
        tick("15:00", 10.0, low_price=10.5),
    ]
    ticks = history(
        spark, *valid_ticks, *spikes, *invalid_ticks, tick("10:00", None, "B")
    )
    expected = [
        ("A", day(9), 10.0, 12.0, 10.0, 11.0, 9, 6, 110.0),
        ("B", day(9), None, None, None, None, 1, 1, None),
    ]
    assert_rows_equal(screening.build_screened_bars(ticks), expected)


def test_session_is_missing_only_if_listing_exchange_was_open(spark):
    trading_days = {
        "A": [1, 2, 5],
        "B": [1, 2, 5],
        "GAP": [1, 5],
        "NEW": [5],
        "C.X": [1, 3, 5],
        "D.X": [1, 5],
        "E.X": [1, 5],
    }
    ticks = history(
        spark,
        *(
            tick(f"{day(n)} 10:00", company=company)
            for company in trading_days
            for n in trading_days[company] * 2
        ),
    )
    assert_rows_equal(
        screening.find_missing_sessions(ticks), [("GAP", "", day(2), 2, 2, False)]
    )


def test_missing_sessions_include_trailing_gaps_and_ignore_outlier_dates(spark):
    trading_days = {"A": [1, 2, 3], "B": [1, 2, 3], "C": [1, 2, 3], "STOPPED": [1]}
    ticks = [
        tick(f"{day(n)} 10:00", company=company)
        for company in trading_days
        for n in trading_days[company]
    ]
    outlier_ticks = [tick("0001-01-03 10:00"), tick("9999-01-01 10:00")]
    expected = [("STOPPED", "", day(n), 3, 3, True) for n in (2, 3)]
    assert_rows_equal(
        screening.find_missing_sessions(history(spark, *ticks, *outlier_ticks)),
        expected,
    )


def assert_quantiles_in_bounds(estimates, moves_by_company):
    assert {row.company for row in estimates} == set(moves_by_company)
    for company, count, *quantiles in estimates:
        moves = sorted(moves_by_company[company])
        assert count == len(moves) and quantiles == sorted(quantiles)
        for probability, value in zip((0.01, 0.25, 0.5, 0.75, 0.99), quantiles):
            min_rank = bisect.bisect_left(moves, value) + 1
            max_rank = bisect.bisect_right(moves, value)
            tolerance = 0.001 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_approx_quantiles_on_skewed_data(spark):
    rng = random.Random(3)
    moves = {
        "A": [rng.gauss(0, 1) for _ in range(100_000)],
        "B": [2.0],
        "C": [1.0, 1.0, 1.0, 5.0],
    }
    ticks = [
        tick(None, 0.0, company, close_price=move)
        for company in moves
        for move in moves[company]
    ]
    ticks += [tick("10:00", None), tick("10:00", company=None)]
    assert_quantiles_in_bounds(
        bars.compute_move_quantiles(table(spark, "tick_history", ticks)).collect(),
        moves,
    )


def test_approx_quantiles_on_sample_data(spark, data_root):
    exact_moves = run_sql(
        f"{data_root}/sf0.01",
        "SELECT company, list(move) AS moves FROM (SELECT company, close_price - open_price AS move FROM tick_history) "
        "WHERE company IS NOT NULL AND move IS NOT NULL GROUP BY ALL",
    )
    estimates = approx_tick_move_quantiles(spark, f"{data_root}/sf0.01").collect()
    assert_quantiles_in_bounds(
        estimates, {row["company"]: row["moves"] for row in exact_moves.to_pylist()}
    )
