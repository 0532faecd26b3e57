"""Spark session configuration helpers and scratch storage that survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tickpress import files

_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch scope", default=None)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def small_file_read_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that tunes the session for reading many small files.

    By default, each task lists only one directory or reads only 32 files. A streaming file source lists
    files on every micro-batch, so keep the context open until the stream stops.
    """
    listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        )
    }
    return settings(spark, listing_conf | {"spark.sql.files.openCostInBytes": "64k"})


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    fs, temp_dir = files.resolve_path(
        spark, f"file://{tempfile.mkdtemp(prefix='tickpress-')}"
    )
    fs.deleteOnExit(temp_dir)
    sc.setCheckpointDir(temp_dir.toString())
    return sc.getCheckpointDir()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete this scope's scratch directories and tables on exit, invalidating any DataFrames that read them."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_scratch_scope.reset, _scratch_scope.set(cleanup_stack))
        yield


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a scratch directory under the checkpoint directory and return its path.

    It is deleted when the enclosing `scratch_scope` exits, or at application exit if there is no scope.
    """
    path = f"{get_checkpoint_dir(spark)}/tickpress-{uuid.uuid4().hex}"
    fs, hadoop_path = files.resolve_path(spark, path)
    fs.mkdirs(hadoop_path)
    if cleanup_stack := _scratch_scope.get():
        cleanup_stack.callback(fs.delete, hadoop_path, True)
    else:
        fs.deleteOnExit(hadoop_path)
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch Parquet table and return a DataFrame that reads it back.

    This truncates lineage, survives executor loss and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark)}/rows"
    rows.write.options(**files.NO_CHECKSUM_FILES).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the context. Lost partitions are recomputed.

    Unlike `materialize`, this leaves no files behind, which matters for long-running jobs.
    """
    was_cached = rows.is_cached
    try:
        yield rows if was_cached else rows.persist()
    finally:
        if not was_cached:
            rows.unpersist()
