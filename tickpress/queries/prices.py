"""Price queries: bars, window statistics, returns, and data quality checks on the tick history and topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpress.operators import audits, bars, screening
from tickpress.operators.messages import filter_timestamped_ticks
from tickpress.plans.market import FIRST_TRADE_DATE, write_financial_from_ticks
from tickpress.plans.messages import write_decoded
from tickpress.queries.inputs import InputTables


def daily_ohlc_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily OHLC bars per company, with the first and last tick timestamps.

    All daily price metrics derive from these bars. They reflect the raw history, including implausible
    prices; `screened_daily_bars` filters those out.
    """
    time_bounds = [
        F.min("tick_time").alias("first_time"),
        F.max("tick_time").alias("last_time"),
    ]
    return bars.build_daily_bars(InputTables(spark, data_dir).ticks, extra=time_bounds)


def financial_daily_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the financial aggregate table: daily prices, open-to-close change and high-low range.

    This is the price input to the analysis table. It has one row per company and day from the first trade
    date onward, including days without news.
    """
    inputs = InputTables(spark, data_dir)
    return write_financial_from_ticks(inputs.ticks, inputs.output("financial")).read()


def hourly_volume_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly OHLC bars per company, with volume and volume-weighted average price (VWAP).

    Shows the intraday distribution of trading volume and prices. Duplicate ticks count only once
    toward volume.
    """
    return bars.build_intraday_bars(InputTables(spark, data_dir).ticks)


def screened_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily bars excluding invalid ticks and price outliers, with the unfiltered range for comparison.

    A single bad tick can inflate the daily range several times over. If the two ranges differ widely, the
    analysis table is unreliable for that day.
    """
    return screening.build_screened_bars(InputTables(spark, data_dir).ticks)


def history_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the streaming job's five-minute window statistics over the stored history.

    Use this to backfill periods the stream missed. No watermark applies, so every window is emitted and
    late ticks are included.
    """
    return bars.flatten_window(
        bars.compute_window_stats(InputTables(spark, data_dir).ticks)
    )


def split_adjusted_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return split-adjusted daily closes and growth factors adjusted for splits and dividends.

    A two-for-one split halves the raw price without changing the value of a holding, so the split alone
    yields a `growth_factor` of 1.
    """
    return bars.compute_adjusted_returns(InputTables(spark, data_dir).ticks)


def rolling_price_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's daily percentage change with its five-day rolling mean and standard deviation.

    Percentages make stocks comparable across price levels. Days without a positive open and close are
    skipped, and the rolling statistics start on a company's fifth day.
    """
    ticks = InputTables(spark, data_dir).ticks.filter(F.isnotnull("company"))
    return bars.compute_rolling_stability(
        bars.add_price_spreads(bars.build_daily_bars(ticks, FIRST_TRADE_DATE))
    )


def approx_tick_move_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of each company's tick-level price changes over the full history.

    Exact percentiles would shuffle all of a company's ticks into one task. These use mergeable sketches
    with a relative rank error of 0.0001.
    """
    return bars.compute_move_quantiles(InputTables(spark, data_dir).ticks)


def tick_history_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored ticks that fail each data quality check, per company and day.

    Run this before relying on the bars. A tick can fail several checks, and days without failures are included.
    """
    return audits.count_history_defects(InputTables(spark, data_dir).ticks)


def tick_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intraday gaps longer than five minutes, which may need a backfill.

    Only gaps between ticks of the same company and trade date are reported. Use `missing_trading_days` to
    find days with no ticks at all.
    """
    return audits.find_tick_gaps(InputTables(spark, data_dir).ticks)


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days missing from a company's history on which its exchange was open.

    The result lists the days to backfill. An exchange is considered open when most of its other companies
    have ticks.
    """
    return screening.find_missing_sessions(InputTables(spark, data_dir).ticks)


def parse_tick_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message into a typed tick with a status, also writing invalid messages to an error table.

    No messages are dropped, so the result covers every offset in the topic.
    """
    inputs = InputTables(spark, data_dir)
    return write_decoded(
        inputs.messages, inputs.output("ticks"), inputs.output("errors")
    )


def late_tick_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ticks per company that the stream could drop with watermark delays of 1, 5, 15 and 60 minutes.

    Use this to tune the watermark delay. It assumes the worst case, where the watermark advances after
    every message.
    """
    return audits.audit_late_ticks(
        filter_timestamped_ticks(InputTables(spark, data_dir).messages)
    )


def reconcile_stream_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matching, mismatched and missing ticks between the topic and the history, per company and day.

    Both come from the same provider, so a discrepancy indicates a lost message or a correction applied to
    only one side. Ticks are compared by close price.
    """
    inputs = InputTables(spark, data_dir)
    return audits.reconcile_ticks(
        filter_timestamped_ticks(inputs.messages), inputs.ticks
    )
