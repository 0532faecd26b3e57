"""Event-time jobs on the tick topic: window statistics, volatility alerts and feed sessions.

Each window is emitted once, when the maximum event time is `watermark_delay` past its end. Its state is
then evicted and late ticks for it are dropped. Watermarks start at the Unix epoch, which would make
pre-1970 ticks late from the outset, so these jobs internally shift event time forward by about 2,000 years.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickpress.functions.times import from_instant, to_micros, to_instant
from tickpress.operators.bars import WINDOW_WIDTH, format_duration, compute_window_stats
from tickpress.operators.messages import filter_timestamped_ticks
from tickpress.session import materialize
from tickpress.sources.messages import MessageSink
from tickpress.streaming.running import Run

DEFAULT_WATERMARK_DELAY = dt.timedelta(minutes=5)

# Schemas for published window messages, stored alerts and stored sessions.
WINDOW_MESSAGE_SCHEMA = (
    "company_name string, window struct<start: timestamp, end: timestamp>, volatility double, "
    "count bigint, min_min double, high_high double, total_volume double"
)
ALERTS_SCHEMA = (
    "company_name string, window_start timestamp_ntz, volatility double, tick_count bigint, "
    "baseline double, ratio double"
)
SESSIONS_SCHEMA = "company_name string, first_time timestamp_ntz, last_time timestamp_ntz, tick_count bigint, total_volume double"

_EVENT_TIME_OFFSET = dt.timedelta(days=730_000)
_JSON_OPTIONS = {"timeZone": "UTC", "ignoreNullFields": "true"}


def aggregate_window_stats(
    messages: DataFrame,
    window_duration: dt.timedelta = WINDOW_WIDTH,
    watermark_delay: dt.timedelta = DEFAULT_WATERMARK_DELAY,
) -> DataFrame:
    """Aggregate a message stream into statistics per company and window, skipping invalid messages."""
    # Round the offset down to a multiple of the window duration to preserve window boundaries.
    offset = _EVENT_TIME_OFFSET // window_duration * window_duration
    stats = compute_window_stats(
        _with_watermark(filter_timestamped_ticks(messages), watermark_delay, offset),
        "company_name",
        window_duration,
    )
    bounds = (
        _shift_timestamp(F.col("window")[bound], -offset).alias(bound)
        for bound in ("start", "end")
    )
    return stats.withColumn("window", F.struct(*bounds))


def encode_windows(windows: DataFrame) -> DataFrame:
    """Serialize each window to a JSON `payload`, using UTC timestamps and omitting null fields."""
    renamed = windows.withColumnRenamed("tick_count", "count")
    return renamed.select(
        F.to_json(F.struct(*renamed.columns), _JSON_OPTIONS).alias("payload")
    )


def decode_windows(messages: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse published window messages into rows for downstream consumers, retaining `passthrough_cols`."""
    return messages.withColumn(
        "sent",
        F.from_json(
            F.col("payload").cast("string"), WINDOW_MESSAGE_SCHEMA, _JSON_OPTIONS
        ),
    ).select(
        "sent.company_name",
        from_instant(F.col("sent.window.start")).alias("window_start"),
        from_instant(F.col("sent.window.end")).alias("window_end"),
        "sent.volatility",
        F.col("sent.count").alias("tick_count"),
        "sent.min_min",
        "sent.high_high",
        "sent.total_volume",
        *passthrough_cols,
    )


def start_window_stats(
    messages: DataFrame,
    sink: MessageSink,
    run: Run,
    window_duration: dt.timedelta = WINDOW_WIDTH,
    watermark_delay: dt.timedelta = DEFAULT_WATERMARK_DELAY,
) -> StreamingQuery:
    """Publish each closed window's statistics to `sink` as a JSON message."""
    writer = sink.write_stream(
        encode_windows(
            aggregate_window_stats(messages, window_duration, watermark_delay)
        )
    )
    return run.start(messages.sparkSession, writer.outputMode("append"))


def start_volatility_alerts(
    messages: DataFrame,
    baselines: DataFrame,
    output_path: str,
    run: Run,
    threshold_factor: float = 3,
) -> StreamingQuery:
    """Append closed windows to `output_path` when volatility exceeds `threshold_factor` times the company baseline."""
    # Materialize once to avoid recomputing the baselines from historical data in every micro-batch.
    valid_baselines = materialize(
        baselines.filter(F.isnotnull("company") & (F.col("baseline") > 0))
    )
    # Use a null-safe join: with plain equality, Catalyst would push an inferred not-null filter below the
    # watermark, and ticks with a null company would no longer advance it.
    joined = aggregate_window_stats(messages).join(
        valid_baselines, F.col("company_name").eqNullSafe(F.col("company"))
    )
    alerts = joined.filter(
        F.col("volatility") > threshold_factor * F.col("baseline")
    ).select(
        "company_name",
        from_instant(F.col("window.start")).alias("window_start"),
        "volatility",
        "tick_count",
        "baseline",
        (F.col("volatility") / F.col("baseline")).alias("ratio"),
    )
    return _append_parquet(alerts, output_path, run)


def start_feed_sessions(
    messages: DataFrame,
    output_path: str,
    run: Run,
    gap_duration: dt.timedelta = dt.timedelta(minutes=10),
    watermark_delay: dt.timedelta = DEFAULT_WATERMARK_DELAY,
) -> StreamingQuery:
    """Sessionize ticks by company and append each session to `output_path` once inactivity exceeds `gap_duration`."""
    ticks = _with_watermark(
        filter_timestamped_ticks(messages).filter(F.isnotnull("company_name")),
        watermark_delay,
        _EVENT_TIME_OFFSET,
    )
    sessions = ticks.groupBy(
        "company_name", F.session_window("tick_time", format_duration(gap_duration))
    ).agg(
        from_instant(_shift_timestamp(F.min("tick_time"), -_EVENT_TIME_OFFSET)).alias(
            "first_time"
        ),
        from_instant(_shift_timestamp(F.max("tick_time"), -_EVENT_TIME_OFFSET)).alias(
            "last_time"
        ),
        F.count("*").alias("tick_count"),
        F.sum("volume").alias("total_volume"),
    )
    return _append_parquet(sessions.drop("session_window"), output_path, run)


def _with_watermark(
    ticks: DataFrame, watermark_delay: dt.timedelta, offset: dt.timedelta
) -> DataFrame:
    shifted = ticks.withColumn(
        "tick_time", _shift_timestamp(to_instant(F.col("tick_time")), offset)
    )
    return shifted.withWatermark("tick_time", format_duration(watermark_delay))


def _shift_timestamp(timestamp: Column, offset: dt.timedelta) -> Column:
    """Shift a timestamp using epoch microseconds, since interval arithmetic depends on the session time zone."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(offset))


def _append_parquet(df: DataFrame, output_path: str, run: Run) -> StreamingQuery:
    return run.start(
        df.sparkSession,
        df.writeStream.outputMode("append")
        .format("parquet")
        .option("path", output_path),
    )
