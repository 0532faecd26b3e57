"""Write DataFrames to partitioned directories.

Partitioned writes are rebalanced: a small partition becomes one file, and a skewed partition is split
across many tasks.
"""

import itertools
import json
import logging
import random
import re
import time
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from typing import BinaryIO, Literal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpress import files, mounted
from tickpress.functions.expressions import nested_literal, quoted
from tickpress.session import settings

# Spark writes both nulls and empty strings to the default partition. A separate sentinel keeps them distinct.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_EMPTY_PARTITION = "__EMPTY__"

# Writes have per-file overhead as well as per-byte cost, so even a small write should use every core.
PARALLEL_WRITE_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k"}

# Characters that Spark escapes in partition directory names.
_ESCAPED_CHARS_PATTERN = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
# Maps Spark codecs to Arrow codecs where the name differs or Arrow does not support the codec.
_CODECS = {"uncompressed": "none", "lz4_raw": "lz4", "lzo": "snappy"}
# Below this row count, dictionary encoding and statistics cost more space and time than they save.
_MIN_ROWS_FOR_INDEX = 100

_log = logging.getLogger(__name__)


def write_folder(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str],
    replace: Literal["nothing", "partitions", "all"],
    file_counts: Mapping[str, int] | None = None,
    **options,
) -> None:
    """Write `rows` to `path` as Parquet. `replace` selects append, dynamic partition overwrite or full overwrite.

    `file_counts` sets the maximum number of files per partition value and requires a single partition column.
    Without it, Spark rebalances by size.
    """
    # Dynamic overwrite swaps partitions in one at a time, which is unnecessary for a new directory.
    if replace == "partitions" and not files.exists(rows.sparkSession, path):
        replace = "nothing"
    repartitioned_df = (
        _repartition_with_salt(rows, *partition_by, file_counts)
        if file_counts
        else repartition_for_write(rows, partition_by)
    )
    writer = (
        repartitioned_df.write.mode("append" if replace == "nothing" else "overwrite")
        .option(
            "partitionOverwriteMode", "dynamic" if replace == "partitions" else "static"
        )
        # With the default attempt ID, this job would also commit any uncommitted files left by a killed job.
        .option(
            "mapreduce.job.application.attempt.id",
            random.SystemRandom().randrange(1, 2**31),
        )
        .options(**files.NO_CHECKSUM_FILES, **options)
    )
    start = time.monotonic()
    with settings(rows.sparkSession, PARALLEL_WRITE_CONF if partition_by else {}):
        writer.parquet(path, partitionBy=list(partition_by) or None)
    _log.info(
        "Wrote %s in %.1f s, replacing %s", path, time.monotonic() - start, replace
    )


@contextmanager
def staged_partitions(
    rows: DataFrame, folder: str, partition_by: Sequence[str]
) -> Iterator[str]:
    """Write `rows` to a temporary staging directory in the mounted `folder` and yield its path.

    Use `mounted.commit_staged_files` to commit the files as a partitioned table.
    """
    spark = rows.sparkSession
    staging_dir = f"{folder}/_stage-{uuid.uuid4().hex}"
    codec = spark.conf.get("spark.sql.parquet.compression.codec").lower()
    partition_values = F.to_json(
        F.array(*(F.col(name).cast("string") for name in partition_by))
    )
    row_struct = F.struct(
        *(quoted(name) for name in rows.columns if name not in partition_by)
    )
    sorted_df = repartition_for_write(rows, partition_by).sortWithinPartitions(
        *partition_by
    )
    write_fn = partial(_write_parquet, codec=_CODECS.get(codec, codec))
    path_fn = partial(_new_file_path, partition_by)
    fs, staging_path = files.resolve_path(spark, staging_dir)
    try:
        with settings(spark, PARALLEL_WRITE_CONF):
            mounted.stage_files(
                sorted_df.select(
                    partition_values.alias("file"), row_struct.alias("row")
                ),
                staging_dir,
                write_fn,
                path_fn,
            )
        yield staging_dir
    finally:
        fs.delete(staging_path, True)


def repartition_for_write(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance `rows` by the partition columns, replacing empty partition values with a sentinel."""
    if not partition_by:
        return rows
    return _replace_string_values(rows, partition_by, "", _EMPTY_PARTITION).hint(
        "rebalance", *partition_by
    )


def restore_empty_strings(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Convert the partition sentinel added by `repartition_for_write` back to an empty string."""
    return _replace_string_values(rows, partition_by, _EMPTY_PARTITION, "")


def partition_columns_from_path(partition_by: Sequence[str]) -> dict[str, Column]:
    """Return expressions that parse each partition value, as a string, from the source file path.

    Only valid for DataFrames read directly from a table's files.
    """

    def unescape(encoded: Column) -> Column:
        return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))

    def parse_partition_value(position: int) -> Column:
        partition_dir = unescape(
            F.split_part("_metadata.file_path", F.lit("/"), F.lit(position))
        )
        return F.nullif(
            unescape(F.substring_index(partition_dir, "=", -1)), F.lit(NULL_PARTITION)
        )

    return {
        name: parse_partition_value(position)
        for position, name in enumerate(partition_by, -len(partition_by) - 1)
    }


def get_listing_settings(
    spark: SparkSession, partition_by: Sequence[str]
) -> dict[str, str]:
    """Return settings that make Spark list a table's files in a single job with one task per core.

    By default, a table with a few date partitions and many subdirectories in each is listed with one job per
    date and one task per subdirectory.
    """
    prefix = "spark.sql.sources.parallelPartitionDiscovery"
    parallelism_conf = {
        f"{prefix}.parallelism": str(spark.sparkContext.defaultParallelism)
    }
    return (
        parallelism_conf | {f"{prefix}.threshold": "1"}
        if len(partition_by) > 1
        else parallelism_conf
    )


def collect_partition_values(rows: DataFrame, column: str) -> set[str | None]:
    """Collect the distinct dates or buckets in `column`, bounded by the table's top-level partition count.

    Values are returned as strings because extreme dates such as 0001-01-01 do not round-trip through Python.
    """
    return {
        row[0]
        for row in rows.select(column)
        .distinct()
        .select(F.col(column).cast("string"))
        .collect()
    }


def _write_parquet(batches: mounted.Batches, stream: BinaryIO, codec: str) -> None:
    record_batches = (
        pa.RecordBatch.from_struct_array(batch["row"]) for batch in batches
    )
    head = pa.Table.from_batches(itertools.islice(record_batches, 2))
    writer_options = dict.fromkeys(
        ["use_dictionary", "write_statistics"], len(head) >= _MIN_ROWS_FOR_INDEX
    )
    with pq.ParquetWriter(
        stream, head.schema, compression=codec, store_schema=False, **writer_options
    ) as writer:
        for chunk in itertools.chain([head], record_batches):
            writer.write(chunk)


def _new_file_path(partition_by: Sequence[str], values: str) -> str:
    """Return a unique relative file path in the partition given by `values`, a JSON array of partition values."""
    escaped_values = (
        _ESCAPED_CHARS_PATTERN.sub(
            lambda match: f"%{ord(match[0]):02X}", value or NULL_PARTITION
        )
        for value in json.loads(values)
    )
    return "/".join(
        [
            *map("{}={}".format, partition_by, escaped_values),
            f"part-{uuid.uuid4().hex}.parquet",
        ]
    )


def _repartition_with_salt(
    rows: DataFrame, column: str, file_counts: Mapping[str, int]
) -> DataFrame:
    num_files = nested_literal(file_counts, "map<string, int>")[
        F.col(column).cast("string")
    ]
    return rows.repartition(
        column, F.pmod(F.hash(*map(quoted, rows.columns)), num_files)
    )


def _replace_string_values(
    rows: DataFrame, columns: Sequence[str], old: str, new: str
) -> DataFrame:
    string_columns = [
        name
        for name, data_type in rows.dtypes
        if name in columns and data_type == "string"
    ]
    if not string_columns:
        return rows
    return rows.withColumns(
        {
            name: F.when(F.col(name) == old, new).otherwise(F.col(name))
            for name in string_columns
        }
    )
