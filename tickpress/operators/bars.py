"""Tick aggregation into OHLC bars and window statistics, plus time series derived from daily bars.

Ticks only go through aggregations with map-side partial aggregation, so skew by company is not a problem.
Window functions partitioned by company run on daily bars, which have at most one row per company and day.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickpress import schemas
from tickpress.functions.times import to_micros

WINDOW_WIDTH = dt.timedelta(minutes=5)
BAR_KEY = ["company", "trade_date"]


def format_duration(duration: dt.timedelta) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{to_micros(duration)} microseconds"


def ohlc_aggregates(
    open_time_col: str = "tick_time", close_time_col: str = "tick_time"
) -> list[Column]:
    """Return open, high, low and close aggregate expressions that do not depend on row order.

    Timestamp ties resolve to the lowest open and the highest close; nulls sort lowest. To roll up bars
    instead of ticks, set `open_time_col` and `close_time_col` to the bars' open and close time columns.
    """
    return [
        F.min(F.struct(open_time_col, "open_price"))["open_price"].alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max(F.struct(close_time_col, "close_price"))["close_price"].alias(
            "close_price"
        ),
    ]


def filter_dated_ticks(ticks: DataFrame, since: dt.date | None = None) -> DataFrame:
    """Keep ticks with a non-null tick time and trade date, optionally only those on or after `since`."""
    dated_ticks = ticks.filter(F.isnotnull("tick_time") & F.isnotnull("trade_date"))
    return (
        dated_ticks
        if since is None
        else dated_ticks.filter(F.col("trade_date") >= since)
    )


def build_daily_bars(
    ticks: DataFrame, since: dt.date | None = None, extra: Sequence[Column] = ()
) -> DataFrame:
    """Build one OHLC bar per company and trade date, including any `extra` aggregates."""
    return (
        filter_dated_ticks(ticks, since)
        .groupBy(*BAR_KEY)
        .agg(*ohlc_aggregates(), *extra)
    )


def build_intraday_bars(
    ticks: DataFrame, width: dt.timedelta = dt.timedelta(hours=1)
) -> DataFrame:
    """Build one OHLC bar per company and `width` interval, with volume and volume-weighted average close.

    Duplicate ticks do not affect OHLC prices but would inflate volume. Trades are therefore deduplicated per
    tick time, keeping the highest volume and then the highest close among ticks where both are positive.
    """
    valid_trade = F.when(
        (F.col("volume") > 0) & (F.col("close_price") > 0),
        F.struct("volume", "close_price"),
    )
    ticks_by_time = ticks.dropna(subset=["company", "tick_time"]).groupBy(
        "company", "tick_time"
    )
    return (
        ticks_by_time.agg(*ohlc_aggregates(), F.max(valid_trade).alias("trade"))
        .groupBy(
            "company",
            F.window("tick_time", format_duration(width))["start"].alias("bar_start"),
        )
        .agg(
            *ohlc_aggregates(),
            F.coalesce(F.sum("trade.volume"), F.lit(0)).alias("volume"),
            (
                F.sum(F.col("trade.volume") * F.col("trade.close_price"))
                / F.sum("trade.volume")
            ).alias("weighted_price"),
        )
    )


def add_price_spreads(bars: DataFrame) -> DataFrame:
    """Return each bar's key and prices with its open-to-close change and high-low range."""
    return bars.select(
        *BAR_KEY,
        *schemas.PRICES,
        (F.col("close_price") - F.col("open_price")).alias("close_open_difference"),
        (F.col("high_price") - F.col("low_price")).alias("high_min_difference"),
    )


def compute_window_stats(
    ticks: DataFrame, company_col: str = "company", width: dt.timedelta = WINDOW_WIDTH
) -> DataFrame:
    """Compute statistics per company and tumbling event-time `window`, for batch or streaming input."""
    # Merging partial variances can leave floating-point error even when all highs are equal.
    is_constant = F.min("high_price") == F.max("high_price")
    return ticks.groupBy(
        company_col, F.window("tick_time", format_duration(width))
    ).agg(
        F.when(is_constant, 0.0)
        .otherwise(F.stddev_pop("high_price"))
        .alias("volatility"),
        F.count("*").alias("tick_count"),
        F.min("low_price").alias("min_min"),
        F.max("high_price").alias("high_high"),
        F.sum("volume").alias("total_volume"),
    )


def flatten_window(stats: DataFrame) -> DataFrame:
    """Replace the `window` struct with `window_start` and `window_end`, preserving column order."""
    columns = stats.columns
    window_index = columns.index("window")
    bounds = (
        F.col(f"window.{bound}").alias(f"window_{bound}") for bound in ("start", "end")
    )
    return stats.select(*columns[:window_index], *bounds, *columns[window_index + 1 :])


def compute_volatility_baselines(
    ticks: DataFrame, until: Column, width: dt.timedelta = WINDOW_WIDTH
) -> DataFrame:
    """Compute each company's mean volatility over windows that end by `until` and have at least two high prices."""
    valid_ticks = ticks.filter(
        F.isnotnull("high_price")
        & F.isnotnull("company")
        & (F.col("tick_time") < until)
    )
    window_stats = compute_window_stats(valid_ticks, width=width).filter(
        (F.col("window.end") <= until) & (F.col("tick_count") >= 2)
    )
    return window_stats.groupBy("company").agg(F.avg("volatility").alias("baseline"))


def compute_move_quantiles(ticks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate percentiles of each company's tick price moves using mergeable sketches with rank error 1/accuracy."""
    percentiles = (1, 25, 50, 75, 99)
    moves = ticks.select(
        "company", (F.col("close_price") - F.col("open_price")).alias("move")
    ).dropna()
    quantiles = moves.groupBy("company").agg(
        F.count("*").alias("tick_count"),
        F.percentile_approx(
            "move", [percentile / 100 for percentile in percentiles], accuracy
        ).alias("values"),
    )
    percentile_cols = (
        F.col("values")[i].alias(f"p{percentile:02}")
        for i, percentile in enumerate(percentiles)
    )
    return quantiles.select("company", "tick_count", *percentile_cols)


def compute_adjusted_returns(ticks: DataFrame) -> DataFrame:
    """Compute split-adjusted closes and the total-return growth factor since the previous bar."""

    def max_positive(column: str, default: float) -> Column:
        return F.coalesce(
            F.max(F.when(F.col(column) > 0, F.col(column))), F.lit(default)
        )

    corporate_actions = [
        max_positive("stock_splits", 1.0).alias("split_ratio"),
        max_positive("dividends", 0.0).alias("dividend"),
    ]
    bars = build_daily_bars(
        ticks.filter(F.isnotnull("company")), extra=corporate_actions
    )
    close = F.when(F.col("close_price") > 0, F.col("close_price"))
    date_desc_window = Window.partitionBy("company").orderBy(F.desc("trade_date"))
    split_factor = F.product("split_ratio").over(
        date_desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    holding_value = (close + F.col("dividend")) * F.col("split_ratio")
    return bars.select(
        *BAR_KEY,
        "split_ratio",
        "dividend",
        F.try_divide(close, F.coalesce(split_factor, F.lit(1.0))).alias(
            "adjusted_close"
        ),
        (holding_value / F.lead(close).over(date_desc_window)).alias("growth_factor"),
    )


def compute_percent_moves(spreads: DataFrame) -> DataFrame:
    """Keep days with a positive open and close, and add `move_pct`, the open-to-close percentage change."""
    valid_spreads = spreads.filter(
        (F.col("open_price") > 0) & (F.col("close_price") > 0)
    )
    return valid_spreads.withColumn(
        "move_pct", 100 * F.col("close_open_difference") / F.col("open_price")
    )


def compute_rolling_stability(spreads: DataFrame, days: int = 5) -> DataFrame:
    """Compute the mean and standard deviation of `move_pct` over each company's last `days` days with valid prices."""
    rolling_window = (
        Window.partitionBy("company").orderBy("trade_date").rowsBetween(1 - days, 0)
    )
    has_full_window = F.count("*").over(rolling_window) == days
    return compute_percent_moves(spreads).select(
        *BAR_KEY,
        "move_pct",
        F.when(has_full_window, F.avg("move_pct").over(rolling_window)).alias(
            "rolling_mean"
        ),
        F.when(has_full_window, F.stddev_pop("move_pct").over(rolling_window)).alias(
            "rolling_volatility"
        ),
    )
