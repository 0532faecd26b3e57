"""Lightweight metadata operations on any Hadoop-compatible file system (HDFS, object stores, local)."""

import json
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

# Reader and writer options that disable Hadoop's checksum sidecar files on `file:` paths. Sidecars double
# the file count and cannot be created for file names containing a colon. Other file systems are unaffected.
NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

_MOVES_AT_ONCE = 16


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = _get_hadoop_class(spark, "fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` exists and is a file."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def get_modification_time(spark: SparkSession, path: str) -> int:
    """Return the modification time of a file or directory in epoch milliseconds."""
    fs, hadoop_path = resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create the directory and its parents if they do not exist."""
    fs, hadoop_path = resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_children(spark: SparkSession, path: str, depth: int = 1) -> list[str]:
    """Return the sorted relative paths `depth` levels below `path`, excluding hidden paths that Spark ignores."""
    fs, hadoop_path = resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    level_paths, statuses_to_paths = (
        hadoop_path,
        _get_hadoop_class(spark, "fs.FileUtil").stat2Paths,
    )
    for _ in range(depth):
        level_paths = statuses_to_paths(fs.listStatus(level_paths))
    relative_parts = (entry.toString().split("/")[-depth:] for entry in level_paths)
    return sorted(
        "/".join(parts)
        for parts in relative_parts
        if not any(part.startswith(("_", ".")) for part in parts)
    )


def move_new(
    spark: SparkSession,
    source: str,
    target: str,
    depth: int,
    rename: Callable[[str], str] = str,
) -> None:
    """Move the files `depth` levels below `source` to `target`, applying `rename` to their relative paths.

    Files whose destination already exists are skipped, so nothing is overwritten and the call is idempotent.
    """
    fs = resolve_path(spark, target)[0]
    to_path = _get_hadoop_class(spark, "fs.Path")
    moves = {
        f"{source}/{name}": f"{target}/{rename(name)}"
        for name in list_children(spark, source, depth)
    }

    def move_file(src: str, dst: str) -> None:
        dst_path = to_path(dst)
        if not fs.exists(dst_path) and not fs.rename(to_path(src), dst_path):
            raise OSError(f"Could not move {src} to {dst}")

    with ThreadPoolExecutor(_MOVES_AT_ONCE) as pool:
        list(
            pool.map(
                fs.mkdirs,
                map(
                    to_path,
                    {target, *(dst.rpartition("/")[0] for dst in moves.values())},
                ),
            )
        )
        list(pool.map(move_file, moves, moves.values()))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    fs, hadoop_path = resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = _get_raw_filesystem(fs).open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting any existing file."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = _get_raw_filesystem(fs).create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def read_record(spark: SparkSession, path: str) -> dict:
    """Return the last record fully written by `write_record`, or an empty dict if there is none."""
    return _read_json_or_empty(spark, path) or _read_json_or_empty(
        spark, f"{path}.copy"
    )


def write_record(spark: SparkSession, path: str, record: dict) -> None:
    """Write a small JSON object so that either the old or the new version is readable after a crash.

    Two copies are written in sequence, so one stays intact while the other is being written. This avoids
    relying on atomic rename, which object stores do not support.
    """
    write_order = (
        [f"{path}.copy", path]
        if _read_json_or_empty(spark, path)
        else [path, f"{path}.copy"]
    )
    for copy_path in write_order:
        write_text(spark, copy_path, json.dumps(record))


def _read_json_or_empty(spark: SparkSession, path: str) -> dict:
    try:
        return json.loads(read_text(spark, path))
    except json.JSONDecodeError:
        return {}


def _get_raw_filesystem(fs):
    """Unwrap the file system's checksum layers, which would make a partially written file unreadable."""
    while fs.getClass().getSimpleName() in ("LocalFileSystem", "ProxyLocalFileSystem"):
        fs = fs.getRawFileSystem()
    return fs


def _get_hadoop_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.{name}")
