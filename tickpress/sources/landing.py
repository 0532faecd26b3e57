"""Landing folder readers that return one row per file: `file_path`, `file_text` and `company`."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpress import mounted
from tickpress.files import NO_CHECKSUM_FILES
from tickpress.session import small_file_read_settings

_READ_OPTIONS = {
    "wholetext": "true",
    "recursiveFileLookup": "true",
    "pathGlobFilter": "*.csv",
    **NO_CHECKSUM_FILES,
}
_ENCODED_FOLDER_PREFIX = "company="


def read_landing_folder(
    spark: SparkSession, root: str, processed_df: DataFrame | None = None
) -> DataFrame:
    """Read the completed CSV files under `root`, which is the `history` or `online` folder or contains them.

    If `processed_df` lists the processed `file_path`s, files older than the oldest unprocessed one are never opened.
    Mounted folders are listed on the executors, so the file listing never reaches the driver.
    """
    if os.path.isdir(mounted.mounted_path(spark, root) or ""):
        return _to_landing_files(_read_mounted_files(spark, root, processed_df))
    with small_file_read_settings(spark):
        return _to_landing_files(
            _select_path_and_text(_read_hadoop_files(spark, root, processed_df))
        )


def _read_mounted_files(
    spark: SparkSession, root: str, processed_df: DataFrame | None
) -> DataFrame:
    listing_df = mounted.list_files(spark, root, ".csv")
    file_path = F.substring_index(F.col("path").cast("string"), "/", -3)
    if processed_df is not None:
        listing_df = listing_df.withColumn("file_path", file_path).join(
            processed_df, "file_path", "left_anti"
        )
    file_text = F.col("content").cast("string")
    return mounted.read_files(listing_df).select(
        file_path.alias("file_path"), file_text.alias("file_text")
    )


def _read_hadoop_files(
    spark: SparkSession, root: str, processed_df: DataFrame | None
) -> DataFrame:
    text_df = spark.read.format("text").options(**_READ_OPTIONS).load(root)
    mtime_col = "_metadata.file_modification_time"
    if processed_df is not None:
        listing_df = spark.read.format("binaryFile").options(**_READ_OPTIONS).load(root)
        new_files_df = listing_df.select(
            _relative_file_path(), F.unix_micros(mtime_col).alias("time")
        ).join(processed_df, "file_path", "left_anti")
        min_mtime = F.lit(new_files_df.agg(F.min("time")).first()[0]).cast("long")
        text_df = text_df.filter(F.col(mtime_col) >= F.timestamp_micros(min_mtime))
    return text_df


def stream_landing_folder(
    spark: SparkSession, root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the completed CSV files under `root` as they arrive. Best run within `small_file_read_settings`."""
    reader = spark.readStream.format("text").options(**_READ_OPTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    with small_file_read_settings(spark):
        return _to_landing_files(_select_path_and_text(reader.load(root)))


def company_folder(company: Column) -> Column:
    """The ticker itself where that is safe as a folder's name, else an encoding of it: `company=BRK%2FB`."""
    encoded = F.concat(
        F.lit(_ENCODED_FOLDER_PREFIX),
        F.replace(F.url_encode(company), F.lit("*"), F.lit("%2A")),
    )
    return F.when(company.rlike(r"^[A-Za-z0-9][\w.-]*\z"), company).otherwise(encoded)


def _relative_file_path() -> Column:
    """Return the source file's path as `<loader>/<folder>/<name>`."""
    encoded_path = F.replace(
        F.substring_index("_metadata.file_path", "/", -3), F.lit("+"), F.lit("%2B")
    )
    return F.try_url_decode(encoded_path).alias("file_path")


def _select_path_and_text(text_df: DataFrame) -> DataFrame:
    return text_df.select(_relative_file_path(), F.col("value").alias("file_text"))


def _to_landing_files(files_df: DataFrame) -> DataFrame:
    """Derive `company` from `file_path`. The path is split before decoding because a ticker may contain a slash."""
    folder = F.split_part("file_path", F.lit("/"), F.lit(2))
    decoded = F.when(
        folder.startswith(_ENCODED_FOLDER_PREFIX),
        F.try_url_decode(F.substr(folder, F.lit(len(_ENCODED_FOLDER_PREFIX) + 1))),
    )
    return files_df.withColumn("company", F.coalesce(decoded, folder))
