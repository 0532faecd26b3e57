"""Batch and streaming readers for input tables, with schema validation and type casting."""

import functools
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickpress import files, schemas
from tickpress.functions.times import from_instant
from tickpress.session import settings


def is_path(location: str) -> bool:
    """Return whether `location` is a path (contains a slash) rather than a catalog table name."""
    return "/" in location


def require_columns(df: DataFrame, columns: Iterable[str], source_name: str) -> None:
    """Raise a ValueError naming `source_name` if `df` is missing any of `columns`."""
    available = set(df.columns)
    missing = [name for name in columns if name not in available]
    if missing:
        raise ValueError(f"Missing columns in {source_name}: {', '.join(missing)}")


def conform_to_schema(
    df: DataFrame, columns: Mapping[str, str], source_name: str
) -> DataFrame:
    """Select and cast `columns`, matching case-insensitively by name or alias. Raise if any is missing."""
    source_columns = {name.lower(): (name, data_type) for name, data_type in df.dtypes}
    selected, missing = [], []
    for name, target_type in columns.items():
        match = source_columns.get(name) or source_columns.get(
            schemas.COLUMN_ALIASES.get(name, name).lower()
        )
        if match is None:
            missing.append(name)
        elif match == (name, target_type):
            selected.append(name)
        else:
            column = (
                from_instant(F.col(match[0]))
                if match[1] == "timestamp"
                else F.col(match[0])
            )
            selected.append(column.try_cast(target_type).alias(name))
    require_columns(df, missing, source_name)
    return df.select(*selected)


def read_table(
    spark: SparkSession, location: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read `columns` from a Parquet file or folder, or from a catalog table."""
    if not is_path(location):
        return conform_to_schema(spark.table(location), columns, location)
    schema = _infer_parquet_schema(
        spark, location, files.get_modification_time(spark, location)
    )
    return conform_to_schema(
        spark.read.schema(schema).parquet(location), columns, location
    )


def stream_table(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files as they arrive in a folder. A single file is read as a bounded stream."""
    reader = spark.readStream.schema(schemas.to_ddl(columns))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if files.is_file(spark, path):
        # The file source only accepts directories and globs, so match the single file with a glob.
        folder, _, file_name = path.rpartition("/")
        path = f"{folder}/{{{file_name}}}"
    return reader.parquet(path)


@functools.lru_cache(maxsize=64)
def _infer_parquet_schema(
    spark: SparkSession, path: str, modified_at: int
) -> StructType:
    """Infer the Parquet schema. Cached by path and modification time because inference triggers a Spark job."""
    with settings(
        spark, {"spark.sql.sources.partitionColumnTypeInference.enabled": "false"}
    ):
        return spark.read.parquet(path).schema
