"""Data quality checks for the tick history, the live topic and the loader state."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickpress import schemas
from tickpress.functions.times import (
    clock_time,
    epoch_micros,
    to_micros,
    timestamp_ntz_literal,
    seconds_between,
    time_slot,
)
from tickpress.operators.bars import BAR_KEY, WINDOW_WIDTH, filter_dated_ticks
from tickpress.operators.quotes import NEVER_LOADED
from tickpress.operators.screening import defect_conditions
from tickpress.operators.shaping import with_preceding_max
from tickpress.session import materialize


def count_history_defects(ticks: DataFrame) -> DataFrame:
    """Count each type of defect per company and trade date.

    Aggregates in stages (distinct row, tick time, day), so no stage has to buffer a company's entire day.
    """
    conditions = defect_conditions()
    distinct_rows = ticks.groupBy(*schemas.TICKS).agg(F.count("*").alias("copies"))
    counts_by_time = distinct_rows.groupBy(*BAR_KEY, "tick_time").agg(
        F.sum("copies").alias("row_count"),
        F.count("*").alias("versions"),
        *(
            F.sum(F.when(condition, F.col("copies")).otherwise(0)).alias(name)
            for name, condition in conditions.items()
        ),
    )
    return counts_by_time.groupBy(*BAR_KEY).agg(
        *(F.sum(name).alias(name) for name in ["row_count", *conditions]),
        F.sum(F.col("row_count") - F.col("versions")).alias("repeated_rows"),
        F.count_if(F.isnotnull("tick_time") & (F.col("versions") > 1)).alias(
            "conflicting_times"
        ),
    )


def find_tick_gaps(
    ticks: DataFrame, threshold: dt.timedelta = dt.timedelta(minutes=5)
) -> DataFrame:
    """Find gaps longer than `threshold` between consecutive ticks, per company and trade date.

    Such a gap cannot fit inside a time bucket of that width. Ticks are therefore reduced to the first
    and last timestamp of each bucket before the shuffle, and only the buckets are sorted.
    """
    valid_ticks = filter_dated_ticks(ticks).filter(F.isnotnull("company"))
    buckets = valid_ticks.groupBy(
        *BAR_KEY, time_slot(F.col("tick_time"), threshold)
    ).agg(F.min("tick_time").alias("gap_end"), F.max("tick_time").alias("last_time"))
    previous_time = F.lag("last_time").over(
        Window.partitionBy(*BAR_KEY).orderBy("gap_end")
    )
    gaps = buckets.select(*BAR_KEY, previous_time.alias("gap_start"), "gap_end")
    start, end = F.col("gap_start"), F.col("gap_end")
    return gaps.filter(end - start > F.lit(threshold)).withColumn(
        "gap_seconds", seconds_between(start, end)
    )


def audit_late_ticks(
    ticks: DataFrame,
    delay_minutes: Sequence[int] = (1, 5, 15, 60),
    width: dt.timedelta = WINDOW_WIDTH,
) -> DataFrame:
    """Count ticks whose window the watermark could already have closed, per company and watermark delay.

    The `front` column is the maximum event time across all earlier offsets. Offsets are unique, so ticks
    are sorted in blocks of at most 65,536 rows; across blocks, only the per-block maxima are sorted.
    """
    events = materialize(
        ticks.select(
            "msg_offset",
            "company_name",
            epoch_micros(F.col("tick_time")).alias("time"),
            ((time_slot(F.col("tick_time"), width) + 1) * to_micros(width)).alias(
                "window_end"
            ),
        )
    )
    block_cols = {
        "block": F.shiftright("msg_offset", 16),
        "segment": F.shiftright("msg_offset", 40),
    }
    with_max_time = with_preceding_max(
        events.withColumns(block_cols),
        "front",
        "time",
        [],
        "msg_offset",
        list(block_cols),
    )
    lateness = F.col("front") - F.col("window_end")
    late_counts = (
        F.struct(
            F.lit(minutes).alias("delay_minutes"),
            F.count_if(lateness >= to_micros(dt.timedelta(minutes=minutes))).alias(
                "late"
            ),
        )
        for minutes in delay_minutes
    )
    window_counts = with_max_time.groupBy("company_name", "window_end").agg(
        F.count("*").alias("ticks"), F.array(*late_counts).alias("late_counts")
    )
    return (
        window_counts.select("company_name", "ticks", F.inline("late_counts"))
        .groupBy("company_name", "delay_minutes")
        .agg(
            F.sum("ticks").alias("tick_count"),
            F.sum("late").alias("late_count"),
            F.count_if(F.col("late") > 0).alias("late_windows"),
        )
    )


def reconcile_ticks(streamed: DataFrame, history: DataFrame) -> DataFrame:
    """Count matching, mismatched and missing tick times between stream and history, per company and streamed day."""

    def normalize_ticks(
        ticks: DataFrame, company_col: str, from_stream: bool
    ) -> DataFrame:
        return ticks.filter(F.isnotnull(company_col) & F.isnotnull("tick_time")).select(
            F.col(company_col).alias("company"),
            F.col("tick_time").cast("date").alias("tick_day"),
            "tick_time",
            "close_price",
            F.lit(from_stream).alias("from_stream"),
        )

    stream_ticks = materialize(normalize_ticks(streamed, "company_name", True))
    stream_days = materialize(stream_ticks.select("tick_day").distinct())
    combined = stream_ticks.unionByName(
        normalize_ticks(history, "company", False).join(
            stream_days, "tick_day", "left_semi"
        )
    )
    from_stream = F.col("from_stream")
    close = F.col("close_price")
    close_matches = F.max(F.when(from_stream, close)).eqNullSafe(
        F.max(F.when(~from_stream, close))
    )
    match_status = (
        F.when(F.bool_and(from_stream), "stream_only")
        .when(~F.bool_or(from_stream), "history_only")
        .when(close_matches, "agreeing")
        .otherwise("differing")
    )
    status_by_time = combined.groupBy("company", "tick_day", "tick_time").agg(
        match_status.alias("verdict")
    )
    statuses = ("agreeing", "differing", "stream_only", "history_only")
    return status_by_time.groupBy("company", "tick_day").agg(
        *(F.count_if(F.col("verdict") == name).alias(name) for name in statuses)
    )


def check_load_freshness(watermarks: DataFrame, ticks: DataFrame) -> DataFrame:
    """Compare each company's saved load watermark with the ticks in the history."""
    watermark = F.col("mark_time")
    latest_time = F.col("newest_tick")
    parsed_watermarks = watermarks.select(
        "company",
        F.nullif(
            clock_time(F.col("last_time")), timestamp_ntz_literal(NEVER_LOADED)
        ).alias("mark_time"),
    )
    history_stats = (
        ticks.select("company", "tick_time")
        .dropna()
        .join(parsed_watermarks, "company", "left")
        .groupBy(
            "company",
            F.when(
                watermark.isNull() | (F.col("tick_time") > watermark),
                F.col("tick_time"),
            ).alias("after"),
        )
        .agg(F.max("tick_time").alias("newest_tick"))
        .groupBy("company")
        .agg(
            F.max("newest_tick").alias("newest_tick"),
            F.count("after").alias("ticks_after_mark"),
        )
    )
    status = (
        F.when(watermark.isNull(), "never_loaded")
        .when(latest_time.isNull(), "no_history")
        .when(watermark < latest_time, "behind")
        .when(watermark > latest_time, "ahead")
        .otherwise("current")
    )
    return (
        parsed_watermarks.join(history_stats, "company", "full")
        .fillna(0)
        .withColumn("status", status)
    )
