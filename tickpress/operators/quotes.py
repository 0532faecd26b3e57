"""Incremental load logic: derive new ticks and high-water marks from a price provider's responses.

A *poll* is the response for one company at one `polled_at`. A company's *watermark* (`mark` in
column and parameter names) is the latest tick time loaded so far.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickpress import schemas
from tickpress.functions.times import (
    clock_time,
    timestamp_ntz_literal,
    quoted_wall_clock,
    seconds_between,
    to_utc,
)
from tickpress.operators.shaping import (
    with_pushdown_barrier,
    join_summary,
    with_preceding_max,
)
from tickpress.session import materialize

# How far the tick clock is ahead of an exchange's local time, and the initial watermark before the first load.
TICK_CLOCK_SHIFT = dt.timedelta(hours=6)
NEVER_LOADED = "1000-01-01 00:00:00"


def parse_quote_time(shift: dt.timedelta | None) -> Column:
    """Parse `bar_time` as local time plus `shift`, ignoring its UTC offset. If `shift` is None, convert it to UTC."""
    local_time = quoted_wall_clock(F.col("bar_time"))
    return (
        to_utc(local_time, F.right("bar_time", F.lit(6)))
        if shift is None
        else local_time + F.lit(shift)
    )


def build_quote_time_mapping(
    quotes: DataFrame, shift: dt.timedelta = TICK_CLOCK_SHIFT
) -> DataFrame:
    """Map each company's distinct bar times to tick time and UTC, with the difference in minutes."""
    bars = quotes.select("company", "bar_time").distinct()
    return bars.withColumns(
        {"tick_time": parse_quote_time(shift), "utc_time": parse_quote_time(None)}
    ).select(
        "company",
        "bar_time",
        "tick_time",
        F.col("tick_time").cast("date").alias("trade_date"),
        "utc_time",
        (seconds_between(F.col("utc_time"), F.col("tick_time")) / 60)
        .cast("int")
        .alias("clock_error_minutes"),
    )


def parse_saved_watermark() -> Column:
    """Parse a state row's `last_time`, falling back to the initial watermark if it is missing or invalid."""
    return F.coalesce(
        clock_time(F.col("last_time")), timestamp_ntz_literal(NEVER_LOADED)
    )


def ensure_tick_time(
    quotes: DataFrame, shift: dt.timedelta | None = TICK_CLOCK_SHIFT
) -> DataFrame:
    """Replace `bar_time` with a parsed `tick_time`, unless it has already been replaced.

    `summarize_polls` and `extract_incremental_ticks` accept either form, so a job that reuses its quotes
    only needs to parse them once.
    """
    if "bar_time" not in quotes.columns:
        return quotes
    return with_pushdown_barrier(quotes, "tick_time", parse_quote_time(shift)).drop(
        "bar_time"
    )


def summarize_polls(
    quotes: DataFrame, shift: dt.timedelta | None = TICK_CLOCK_SHIFT
) -> DataFrame:
    """Materialize one row per poll, with its latest tick time at or before `polled_at`, if any, as `newest`."""
    parsed_quotes = ensure_tick_time(quotes, shift)
    eligible_time = F.when(F.col("tick_time") <= F.col("polled_at"), F.col("tick_time"))
    return materialize(
        parsed_quotes.groupBy("company", "polled_at").agg(
            F.max(eligible_time).alias("newest")
        )
    )


def extract_incremental_ticks(
    quotes: DataFrame,
    marks: DataFrame,
    shift: dt.timedelta | None = TICK_CLOCK_SHIFT,
    polls: DataFrame | None = None,
) -> DataFrame:
    """Return the ticks to load from each poll: those after the watermark and at or before `polled_at`.

    Polls do not need to be replayed sequentially. A poll's watermark is the greater of the saved watermark
    and the latest eligible tick of any earlier poll, which is a running maximum over the `summarize_polls` output.
    """
    polls = summarize_polls(quotes, shift) if polls is None else polls
    polls = polls.withColumn("poll_day", F.col("polled_at").cast("date"))
    polls = with_preceding_max(
        polls, "mark", "newest", ["company"], "polled_at", ["poll_day"]
    )
    polls = polls.join(marks, "company", "left").withColumn(
        "mark", F.greatest("mark", parse_saved_watermark())
    )
    polls_with_new_ticks = polls.filter(F.col("newest") > F.col("mark")).select(
        "company", "polled_at", "mark"
    )
    eligible_ticks = ensure_tick_time(quotes, shift).filter(
        F.col("tick_time") <= F.col("polled_at")
    )
    joined = join_summary(
        eligible_ticks, polls_with_new_ticks, ["company", "polled_at"]
    )
    return joined.filter(F.col("tick_time") > F.col("mark")).select(
        "company", "polled_at", "tick_time", *schemas.MEASURES
    )


def compute_watermark_changes(
    quotes: DataFrame, marks: DataFrame, shift: dt.timedelta | None = TICK_CLOCK_SHIFT
) -> DataFrame:
    """Return each known company's old and new watermark, and whether it was inserted, advanced or unchanged."""
    eligible_time = F.when(F.col("tick_time") <= F.col("polled_at"), F.col("tick_time"))
    latest_times = (
        quotes.withColumn("tick_time", parse_quote_time(shift))
        .groupBy("company")
        .agg(F.max(eligible_time).alias("newest"))
    )
    has_advanced = F.col("newest") > F.col("old_mark")
    return (
        marks.join(latest_times, "company", "full")
        .withColumn("old_mark", parse_saved_watermark())
        .select(
            "company",
            F.col("old_mark").cast("string"),
            F.greatest("old_mark", "newest").cast("string").alias("new_mark"),
            F.when(F.isnull("last_time"), "inserted")
            .when(has_advanced, "advanced")
            .otherwise("unchanged")
            .alias("outcome"),
        )
    )


def get_latest_watermarks(ticks: DataFrame) -> DataFrame:
    """Return one state row per company with its latest tick time."""
    return ticks.groupBy("company").agg(
        F.max("tick_time").cast("string").alias("last_time")
    )


def select_latest_daily_polls(
    quotes: DataFrame,
    first_day: dt.date,
    end_day: dt.date,
    shift: dt.timedelta | None = TICK_CLOCK_SHIFT,
) -> DataFrame:
    """Return the ticks of the latest poll for each company and exchange-local day in [`first_day`, `end_day`)."""
    # Valid bar times sort lexicographically, so the range filter can be pushed down to the scan.
    in_range = quotes.filter(
        (F.col("bar_time") >= str(first_day)) & (F.col("bar_time") < str(end_day))
    )
    parsed_quotes = with_pushdown_barrier(
        in_range, "tick_time", parse_quote_time(shift)
    ).filter(F.isnotnull("tick_time"))
    dated_quotes = parsed_quotes.withColumn(
        "slice_day", F.left("bar_time", F.lit(10)).try_cast("date")
    )
    latest_polls = dated_quotes.groupBy("company", "slice_day").agg(
        F.max("polled_at").alias("polled_at")
    )
    latest_quotes = join_summary(
        dated_quotes, latest_polls, latest_polls.columns, "left_semi"
    )
    return latest_quotes.select(
        "company", "slice_day", "polled_at", "tick_time", *schemas.MEASURES
    )


def find_revised_bars(quotes: DataFrame) -> DataFrame:
    """Return the bars for which the provider sent more than one version, with their first and last close.

    Revisions are rare, so a cheap first pass identifies them and only their rows are shuffled for
    the distinct counts.
    """
    has_changed = F.lit(False)
    for measure in schemas.MEASURES:
        has_changed |= (F.min(measure) < F.max(measure)) | F.count(measure).between(
            1, F.count("*") - 1
        )
    key_cols = ["company", "bar_time"]
    revised_keys = (
        quotes.groupBy(*key_cols)
        .agg(has_changed.alias("changed"))
        .filter("changed")
        .select(*key_cols)
    )
    first_close_order = F.struct(
        "polled_at", F.isnull("close_price"), -F.col("close_price")
    )
    return (
        join_summary(quotes, revised_keys, key_cols, "left_semi")
        .groupBy(*key_cols)
        .agg(
            F.count_distinct(F.struct(*schemas.MEASURES)).alias("version_count"),
            F.count_distinct("polled_at").alias("poll_count"),
            F.min("polled_at").alias("first_polled_at"),
            F.max("polled_at").alias("last_polled_at"),
            F.min_by("close_price", first_close_order).alias("first_close"),
            F.max_by("close_price", F.struct("polled_at", "close_price")).alias(
                "last_close"
            ),
        )
    )
