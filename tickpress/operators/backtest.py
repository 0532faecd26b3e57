"""Backtesting of a sentiment trading strategy on historical data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickpress.operators.bars import BAR_KEY


def filter_point_in_time_items(items: DataFrame) -> DataFrame:
    """Keep only feed items fetched by the end of their `feed_day`, to avoid look-ahead bias."""
    return items.filter(F.col("fetched_at").cast("date") <= F.col("feed_day"))


def build_sentiment_positions(media: DataFrame, spreads: DataFrame) -> DataFrame:
    """Go long after a day of positive sentiment and short after a negative one, from the next session's open to close.

    Returns each position's `company`, `trade_date`, `side` (1 or -1) and price `move` as a fraction of the open.
    """
    has_valid_prices = (F.col("open_price") > 0) & (F.col("close_price") > 0)
    session = F.struct(
        "trade_date",
        F.when(
            has_valid_prices, F.col("close_open_difference") / F.col("open_price")
        ).alias("move"),
    )
    company_window = Window.partitionBy("company").orderBy("trade_date")
    next_sessions = spreads.select(
        *BAR_KEY, F.lead(session).over(company_window).alias("next")
    )
    # Round so that floating-point error in a sum that should be zero does not open a position.
    side = F.signum(F.round("mean_sentiment", 9)).alias("side")
    positions = media.join(next_sessions, BAR_KEY).select("company", "next.*", side)
    return positions.filter((F.col("side") != 0) & F.isnotnull("move"))


def compute_backtest_performance(positions: DataFrame) -> DataFrame:
    """Compute equal-weighted daily returns and cumulative value, with a long-only benchmark of the same stocks."""
    daily_returns = positions.groupBy("trade_date").agg(
        F.count_if(F.col("side") > 0).alias("long_count"),
        F.count_if(F.col("side") < 0).alias("short_count"),
        F.avg(F.col("side") * F.col("move")).alias("strategy_return"),
        F.avg("move").alias("benchmark_return"),
    )
    # An unpartitioned window is safe here because there is only one row per day.
    running_window = Window.orderBy("trade_date")
    cumulative_values = {
        f"{name}_value": F.product(1 + F.col(f"{name}_return")).over(running_window)
        for name in ("strategy", "benchmark")
    }
    return daily_returns.withColumns(cumulative_values).withColumn(
        "peak_value", F.greatest(F.max("strategy_value").over(running_window), F.lit(1))
    )
