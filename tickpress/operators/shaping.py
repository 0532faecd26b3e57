"""DataFrame helpers for preserving parallelism and handling data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tickpress.session import materialize

# Scans are split by Parquet row group. Below this many bytes per core, there are too few splits to use every core.
_SMALL_SCAN_BYTES = 8 << 20


def repartition_if_small(
    df: DataFrame, sized_like: DataFrame | None = None
) -> DataFrame:
    """Repartition a small scan evenly across all cores before expensive per-row work.

    A large scan already has enough splits and is not shuffled. The size is estimated from the file
    listing. A stream has no such estimate, so pass a table of comparable size as `sized_like`.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = (
        (df if sized_like is None else sized_like)
        ._jdf.queryExecution()
        .analyzed()
        .stats()
        .sizeInBytes()
    )
    return (
        df.repartition(num_cores) if size_bytes < num_cores * _SMALL_SCAN_BYTES else df
    )


def with_pushdown_barrier(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add an expensive column, blocking predicate pushdown so that later filters do not recompute it.

    Catalyst inlines a projected expression into every filter that it pushes below the projection.
    It cannot push a filter below the generator that produces the filter's input.
    """
    return df.withColumn(output_col, F.explode_outer(F.array(expr)))


def collect_if_small(df: DataFrame, limit: int) -> list[Row] | None:
    """Collect all rows if there are at most `limit`, otherwise return None."""
    rows = df.take(limit + 1)
    return rows if len(rows) <= limit else None


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a per-key summary to a DataFrame whose join keys may be heavily skewed.

    The summary is materialized first, so Spark can broadcast it if its measured size allows. Otherwise
    both sides are plain shuffles, the only plan shape in which adaptive query execution splits a skewed
    key. Joining directly to the aggregate would leave that key in a single task.
    """
    return df.join(materialize(summary), list(keys), how)


def null_safe_semi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `left` whose keys occur in `right`, treating nulls as equal."""
    return _null_safe_join(left, right, keys, "left_semi")


def null_safe_anti_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `left` whose keys do not occur in `right`, treating nulls as equal."""
    return _null_safe_join(left, right, keys, "left_anti")


def with_preceding_max(
    df: DataFrame,
    output_col: str,
    value_col: str,
    keys: Sequence[str],
    order_col: str,
    bucket_cols: Sequence[str],
) -> DataFrame:
    """Add the running maximum of `value_col` per key, ordered by `order_col` and excluding the current row.

    A plain window would sort all rows of a key in one task. `bucket_cols` lists progressively coarser
    columns that are non-decreasing along `order_col`. The window covers only one bucket, and the maximum of
    earlier buckets is computed recursively from the per-bucket maxima. `order_col` must be unique per key.
    """
    partition_cols = [*keys, *bucket_cols]
    preceding_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_local_max = df.withColumn(output_col, F.max(value_col).over(preceding_window))
    if not bucket_cols:
        return with_local_max
    bucket_maxima = df.groupBy(*partition_cols).agg(F.max(value_col).alias(value_col))
    preceding_maxima = with_preceding_max(
        bucket_maxima, output_col, value_col, keys, bucket_cols[0], bucket_cols[1:]
    )
    joined = with_local_max.join(
        preceding_maxima.select(*partition_cols, F.col(output_col).alias("carried")),
        partition_cols,
    )
    return joined.withColumn(output_col, F.greatest(output_col, "carried")).drop(
        "carried"
    )


def with_row_index(df: DataFrame, output_col: str, order_col: str) -> DataFrame:
    """Add a zero-based row index ordered by the unique `order_col`, numbering range partitions in parallel."""
    partitioned = materialize(
        df.repartitionByRange(order_col).withColumn("range_no", F.spark_partition_id())
    )
    preceding_count = F.sum("count").over(Window.orderBy("range_no")) - F.col("count")
    offsets = (
        partitioned.groupBy("range_no")
        .count()
        .select("range_no", preceding_count.alias("range_start"))
    )
    with_local_index = partitioned.withColumn(
        output_col,
        F.row_number().over(Window.partitionBy("range_no").orderBy(order_col)) - 1,
    )
    return (
        with_local_index.join(offsets, "range_no")
        .withColumn(output_col, F.col(output_col) + F.col("range_start"))
        .drop(*offsets.columns)
    )


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    right_keys = right.select(*(F.col(key).alias(f"other_{key}") for key in keys))
    return left.join(
        right_keys, [F.col(key).eqNullSafe(F.col(f"other_{key}")) for key in keys], how
    )
