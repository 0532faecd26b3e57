"""Loaders that land provider responses as CSV files and track a watermark per company.

A load stages its files and watermarks, moves the files to their final names, then saves the watermarks. The next
run first completes any interrupted load, so no tick is lost or landed twice.
"""

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpress import schemas
from tickpress.functions.times import timestamp_ntz_literal, parse_day
from tickpress.operators.quotes import (
    NEVER_LOADED,
    TICK_CLOCK_SHIFT,
    select_latest_daily_polls,
    compute_watermark_changes,
    extract_incremental_ticks,
    get_latest_watermarks,
    summarize_polls,
    parse_saved_watermark,
)
from tickpress.session import materialize
from tickpress.sinks.journal import Journal
from tickpress.sinks.landing import (
    release_landing_files,
    stage_landing_files,
    format_filename_timestamp,
)
from tickpress.sinks.partitions import write_folder
from tickpress.sinks.tables import FolderTable

BACKFILL_DAYS = 28

# Spark truncates an unpartitioned table before writing, but swaps partitions in after writing.
# Watermarks are therefore partitioned by hash bucket, so they stay readable during an overwrite.
_MARK_BUCKETS = 4


def read_watermarks(spark: SparkSession, state: str) -> DataFrame:
    """Read the watermarks in the `state` folder, or return an empty DataFrame if it does not exist yet."""
    table = _open_watermark_table(spark, state)
    columns = schemas.TABLES["load_marks"]
    table.prepare_update()
    return (
        table.read().select(*columns)
        if table.exists()
        else spark.createDataFrame([], schemas.to_ddl(columns))
    )


def save_marks(marks: DataFrame, state: str) -> None:
    """Upsert one watermark per company into `state`. A saved watermark is only replaced by a later one."""
    table = _open_watermark_table(marks.sparkSession, state)
    bucket = F.pmod(F.xxhash64("company"), F.lit(_MARK_BUCKETS))
    if table.exists():
        saved_watermarks = read_watermarks(marks.sparkSession, state).withColumn(
            "is_saved", F.lit(True)
        )
        by_company = saved_watermarks.unionByName(
            marks, allowMissingColumns=True
        ).groupBy("company")
        latest_watermarks = by_company.agg(
            F.max_by("last_time", F.struct(parse_saved_watermark(), "is_saved")).alias(
                "last_time"
            )
        )
        table.rewrite(latest_watermarks.withColumn("bucket", bucket))
    else:
        table.append(marks.withColumn("bucket", bucket))


def compute_watermarks(ticks: DataFrame, companies: DataFrame) -> DataFrame:
    """Return each company's latest tick time as its watermark, or the initial value for `companies` without ticks."""
    initial_watermarks = companies.select(
        "company", timestamp_ntz_literal(NEVER_LOADED).alias("tick_time")
    )
    return get_latest_watermarks(
        ticks.select(initial_watermarks.columns).union(initial_watermarks)
    )


def add_initial_watermarks(tickers: DataFrame, state: str) -> None:
    """Save the initial watermark for each `company` that has none, registering it before its first poll."""
    save_marks(
        tickers.select("company", F.lit(NEVER_LOADED).alias("last_time")).distinct(),
        state,
    )


def get_backfill_state_path(spark: SparkSession, state: str) -> str:
    """Return a separate path under `state` for backfills that must not advance the online loader's watermarks."""
    watermark_table = _open_watermark_table(spark, state)
    return watermark_table.side_table("backfill", watermark_table.partition_by).path


def load_increment(
    quotes: DataFrame,
    state: str,
    landing: str,
    shift: dt.timedelta | None = TICK_CLOCK_SHIFT,
    stop_before_marks: bool = False,
) -> DataFrame:
    """Land the ticks in `quotes` that are newer than the saved watermarks, advance the watermarks, and return the ticks.

    Each company's file is named after its first and last poll times. None of its values predate the first poll, so
    a backfill from any later poll sorts after it. `stop_before_marks` simulates a failure after the files have
    landed but before the watermarks are saved.
    """
    spark = quotes.sparkSession
    folder = f"{landing}/online"
    journal = _journal(spark, state, folder)
    journal.finish()
    polls = summarize_polls(quotes, shift)
    ticks = materialize(
        extract_incremental_ticks(quotes, read_watermarks(spark, state), shift, polls)
    )
    file_name = F.concat_ws(
        "_",
        format_filename_timestamp(F.min("polled_at")),
        format_filename_timestamp(F.max("polled_at")),
    )
    prepare = _make_load_preparer(
        ticks, ["company"], file_name, compute_watermarks(ticks, polls)
    )
    if stop_before_marks:
        staging_dir, _ = journal.stage(prepare)
        release_landing_files(spark, f"{staging_dir}/files", folder)
    else:
        journal.commit(prepare)
    return ticks


def advance_watermarks(
    quotes: DataFrame, state: str, shift: dt.timedelta | None = TICK_CLOCK_SHIFT
) -> DataFrame:
    """Advance the saved watermarks past the ticks in `quotes` that are due to load, and return each company's change."""
    changes = materialize(
        compute_watermark_changes(
            quotes, read_watermarks(quotes.sparkSession, state), shift
        )
    )
    updates = changes.filter(F.col("outcome") != "unchanged")
    save_marks(updates.select("company", F.col("new_mark").alias("last_time")), state)
    return changes


def backfill(
    quotes: DataFrame,
    run_date: dt.date | str,
    state: str,
    landing: str,
    days: int = BACKFILL_DAYS,
    shift: dt.timedelta | None = TICK_CLOCK_SHIFT,
) -> DataFrame:
    """Land the `days` days before `run_date` by company and day, save the watermarks, and return the ticks.

    Files are named by poll time and day, so reruns are idempotent. If a later poll covers a day, its
    file supersedes the earlier one.
    """
    end_day = parse_day(run_date)
    journal = _journal(quotes.sparkSession, state, f"{landing}/history")
    journal.finish()
    ticks = materialize(
        select_latest_daily_polls(quotes, end_day - dt.timedelta(days), end_day, shift)
    )
    file_name = F.concat_ws(
        "_", format_filename_timestamp(F.max("polled_at")), "slice_day"
    )
    journal.commit(
        _make_load_preparer(
            ticks, ["company", "slice_day"], file_name, get_latest_watermarks(ticks)
        )
    )
    return ticks.drop("polled_at")


def _make_load_preparer(
    ticks: DataFrame, keys: list[str], name: Column, marks: DataFrame
) -> Callable[[str], dict]:
    def prepare(staging_dir: str) -> dict:
        stage_landing_files(ticks, keys, name, f"{staging_dir}/files")
        write_folder(marks, f"{staging_dir}/marks", (), "nothing")
        return {"marks": schemas.to_ddl(schemas.TABLES["load_marks"])}

    return prepare


def _journal(spark: SparkSession, state: str, folder: str) -> Journal:
    def apply(staging_dir: str, plan: dict) -> None:
        release_landing_files(spark, f"{staging_dir}/files", folder)
        save_marks(
            spark.read.schema(plan["marks"]).parquet(f"{staging_dir}/marks"), state
        )

    return Journal(spark, f"{folder}/_pending", apply)


def _open_watermark_table(spark: SparkSession, state: str) -> FolderTable:
    return FolderTable(spark, state, ("bucket",))
