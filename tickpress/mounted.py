"""Write, list and read large numbers of small files from tasks, on a file system mounted on every executor.

Spark's built-in data sources cost milliseconds per file on such a file system: without its native library, Hadoop
spawns a process for every file and directory it creates. They also send the driver an entry per file. This module
instead represents files as DataFrame rows, and each task opens the files for its own rows.
"""

import itertools
import os
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpress import files
from tickpress.session import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

_MANIFEST = "staged string, file string"
_ENTRIES = "path binary, is_folder boolean, size long"
_ROWS_PER_BATCH = 10_000
_BYTES_PER_BATCH = 4 << 20
_BYTES_PER_TASK = 32 << 20


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local file system path for `path`, or None if it is only accessible through Hadoop."""
    filesystem, hadoop_path = files.resolve_path(spark, path)
    uri = filesystem.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def stage_files(
    rows: DataFrame,
    stage: str,
    write_fn: Callable[[Batches, BinaryIO], None],
    name: Callable[[str], str] = str,
) -> None:
    """Write one file to `stage` for each run of consecutive rows with the same `file` value.

    `write_fn` receives the rows without the `file` column, and `name` maps that value to the relative target path.
    The manifest lists only files from committed task attempts, so task retries do not create duplicates.
    """
    staging_dir = mounted_path(rows.sparkSession, stage)

    def write_partition(batches: Batches) -> Iterator[dict]:
        attempt_id = uuid.uuid4().hex
        os.makedirs(f"{staging_dir}/{attempt_id}")
        for file_index, (file_key, group) in enumerate(
            itertools.groupby(_split_batches_by_file(batches), itemgetter(0))
        ):
            with open(f"{staging_dir}/{attempt_id}/{file_index}", "wb") as stream:
                write_fn(map(itemgetter(1), group), stream)
            yield {"staged": f"{attempt_id}/{file_index}", "file": name(file_key)}

    manifest = rows.mapInArrow(
        lambda batches: _to_record_batches(write_partition(batches)), _MANIFEST
    )
    manifest.write.options(**files.NO_CHECKSUM_FILES).parquet(f"{stage}/manifest")


def is_staged(spark: SparkSession, stage: str) -> bool:
    """Return whether `stage_files` has written to this staging directory."""
    return files.exists(spark, f"{stage}/manifest")


def commit_staged_files(spark: SparkSession, stage: str, folder: str) -> None:
    """Move the files written by `stage_files` to their target paths under `folder`.

    Files whose target already exists are skipped, so nothing is overwritten and the call is idempotent.
    """
    staging_dir = mounted_path(spark, stage)
    target_dir = mounted_path(spark, folder)
    # Spark's readers skip file names that the JVM cannot decode.
    encoding = spark._jvm.System.getProperty("sun.jnu.encoding")

    def move_files(batches: Batches) -> Batches:
        for batch in batches:
            for entry in batch.to_pylist():
                path = f"{target_dir}/{entry['file']}".encode(encoding, "replace")
                # Create the directory first: looking up a missing one blocks on the shared parent directory's lock.
                os.makedirs(os.path.dirname(path), exist_ok=True)
                if not os.path.exists(path):
                    os.rename(f"{staging_dir}/{entry['staged']}", path)
            yield batch.slice(0, 0)

    files.make_dirs(spark, folder)
    manifest = spark.read.schema(_MANIFEST).parquet(f"{stage}/manifest")
    manifest.mapInArrow(move_files, _MANIFEST).write.format("noop").mode(
        "append"
    ).save()


def list_files(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """Recursively list the `path` and `size` of files ending in `suffix`, skipping hidden and empty files."""

    def scan_directory(path: bytes, recursive: bool) -> Iterator[dict]:
        for entry in os.scandir(path):
            if entry.name.startswith(b".") or (
                entry.name.startswith(b"_") and b"=" not in entry.name
            ):
                continue
            if entry.is_dir() and recursive:
                yield from scan_directory(entry.path, recursive)
            elif entry.is_dir():
                yield {"path": entry.path, "is_folder": True, "size": 0}
            elif entry.name.endswith(suffix.encode()) and entry.is_file():
                yield {
                    "path": entry.path,
                    "is_folder": False,
                    "size": entry.stat().st_size,
                }

    def expand_directories(batches: Batches, recursive: bool) -> Batches:
        rows = (row for batch in batches for row in batch.to_pylist())
        expanded = (
            scan_directory(row["path"], recursive) if row["is_folder"] else [row]
            for row in rows
        )
        return _to_record_batches(itertools.chain.from_iterable(expanded))

    root = F.lit(mounted_path(spark, folder)).cast("binary")
    listing = spark.range(1, numPartitions=1).select(
        root.alias("path"), F.lit(True).alias("is_folder")
    )
    # Repartition the entries of the top two levels so that their subdirectories are scanned in parallel.
    for _ in range(2):
        listing = listing.mapInArrow(
            partial(expand_directories, recursive=False), _ENTRIES
        )
        listing = listing.repartition(spark.sparkContext.defaultParallelism, "path")
    return (
        listing.mapInArrow(partial(expand_directories, recursive=True), _ENTRIES)
        .filter("size > 0")
        .select("path", "size")
    )


def read_files(listing: DataFrame) -> DataFrame:
    """Return the `path` and `content` of each file in a `list_files` listing.

    The listing is materialized at call time, but the contents are re-read on every action.
    """

    def read_partition(batches: Batches) -> Batches:
        buffer, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with open(path, "rb") as stream:
                buffer.append({"path": path, "content": stream.read()})
                buffered_bytes += stream.tell()
            if buffered_bytes >= _BYTES_PER_BATCH:
                yield from _to_record_batches(buffer)
                buffer, buffered_bytes = [], 0
        yield from _to_record_batches(buffer)

    listing = materialize(listing.select("path", "size"))
    total_bytes = listing.agg(F.sum("size")).first()[0] or 0
    num_partitions = max(
        listing.sparkSession.sparkContext.defaultParallelism,
        total_bytes // _BYTES_PER_TASK,
    )
    return (
        listing.select("path")
        .repartition(num_partitions, "path")
        .mapInArrow(read_partition, "path binary, content binary")
    )


def _split_batches_by_file(batches: Batches) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Split each batch into runs of equal `file` values, yielding each value with the run's remaining columns."""
    for batch in batches:
        runs = pc.run_end_encode(batch["file"])
        payload = batch.drop_columns(["file"])
        for file_key, (start, end) in zip(
            runs.values.to_pylist(), itertools.pairwise([0, *runs.run_ends.to_pylist()])
        ):
            yield file_key, payload.slice(start, end - start)


def _to_record_batches(rows: Iterable[dict]) -> Batches:
    return (
        pa.RecordBatch.from_pylist(list(chunk))
        for chunk in itertools.batched(rows, _ROWS_PER_BATCH)
    )
