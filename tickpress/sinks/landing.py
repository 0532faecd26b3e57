"""Write ticks to a landing directory as `<ticker>/<name>.csv`.

Consumers identify files by path and resolve conflicts in favor of the file name that sorts last. File names
therefore start with the poll timestamp and derive deterministically from the content, and files are never overwritten.
"""

from typing import BinaryIO
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpress import files, mounted, schemas
from tickpress.operators.shaping import join_summary
from tickpress.session import settings
from tickpress.sinks.partitions import PARALLEL_WRITE_CONF
from tickpress.sources.landing import company_folder

# Landing files are read whole, so split a high-volume company's load into files of a few megabytes.
TICKS_PER_FILE = 100_000

_HEADER_LINE = ",".join(schemas.CSV_HEADER.values()).encode() + b"\n"


def format_filename_timestamp(time: Column) -> Column:
    """Format a timestamp as a chronologically sortable string without colons, which some file systems reject."""
    padded_timestamp = F.rpad(
        F.translate(time.cast("string"), " :.", "T"),
        len("yyyy-MM-ddTHHmmssSSSSSS"),
        "0",
    )
    return F.overlay(padded_timestamp, F.lit("."), len("yyyy-MM-ddTHHmmss") + 1, 0)


def stage_landing_files(
    ticks: DataFrame, keys: list[str], name: Column, stage: str
) -> None:
    """Write ticks, grouped by `keys`, as CSV files with headers to a staging directory hidden from consumers.

    `name` is an aggregate expression that gives each group's file name prefix. Rows in a group with the same
    tick time go to the same file, sorted so that the row with the highest measures is last and takes precedence.
    """
    loads = ticks.groupBy(*keys).agg(
        name.alias("load"), F.ceil(F.count("*") / TICKS_PER_FILE).alias("parts")
    )
    loads = loads.withColumn(
        "load", F.concat(company_folder(F.col("company")), F.lit("/"), "load")
    )
    part_index = F.pmod(F.xxhash64("tick_time"), "parts")
    path = F.concat("load", F.lit("_"), part_index, F.lit(".csv"))
    ticks_with_path = join_summary(ticks, loads, keys).withColumn("file", path)
    csv_columns = (
        F.col(column).cast("string").alias(header)
        for column, header in schemas.CSV_HEADER.items()
    )
    csv_df = (
        ticks_with_path.repartition("file")
        .sortWithinPartitions("file", *schemas.CSV_HEADER)
        .select(*csv_columns, "file")
    )
    with settings(ticks.sparkSession, PARALLEL_WRITE_CONF):
        if mounted.mounted_path(ticks.sparkSession, stage):
            # All fields are timestamps or numbers, so no quoting is needed.
            line = F.array_join(
                F.array(*schemas.CSV_HEADER.values()), ",", null_replacement=""
            )
            mounted.stage_files(
                csv_df.select("file", line.alias("line")), stage, _write_csv
            )
        else:
            csv_df.write.options(**files.NO_CHECKSUM_FILES).partitionBy("file").csv(
                stage, header=True
            )


def release_landing_files(spark: SparkSession, stage: str, folder: str) -> None:
    """Commit staged files to their final paths in `folder`, skipping any that already exist."""

    def get_final_path(staged_path: str) -> str:
        return unquote(staged_path.partition("/")[0].removeprefix("file="))

    if mounted.is_staged(spark, stage):
        mounted.commit_staged_files(spark, stage, folder)
    else:
        files.move_new(spark, stage, folder, 2, get_final_path)


def _write_csv(batches: mounted.Batches, stream: BinaryIO) -> None:
    stream.write(_HEADER_LINE)
    for batch in batches:
        stream.write(
            "\n".join(batch["line"].to_numpy(zero_copy_only=False)).encode() + b"\n"
        )
