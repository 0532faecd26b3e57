"""Shared Spark helpers for the operators: input normalization, intermediate tables and prefix sums."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickpress.llm.words import sanitize_utf8
from tickpress.operators.shaping import with_pushdown_barrier
from tickpress.session import materialize, settings

# Approximate number of rows sorted in each window partition of a prefix sum.
ROWS_PER_RUN = 10_000
# Maximum number of 64-bit rows in an id bitmap, which keeps it safe to broadcast.
BITMAP_ROWS = 1 << 20


class Corpus(NamedTuple):
    """Documents with unique ids, along with the document count and total text size in bytes."""

    rows: DataFrame
    n_docs: int
    n_bytes: int

    @property
    def texts(self) -> DataFrame:
        """The `doc_id` and `text` columns, with UTF-8 sanitized for use in Python UDFs."""
        return self.rows.select("doc_id", sanitize_utf8(F.col("text")).alias("text"))


def build_corpus(docs: DataFrame) -> Corpus:
    """Compute corpus statistics and deduplicate on `doc_id` so that it can serve as a join key.

    Rows with a null id are dropped. Among rows with the same id, the one whose text sorts last is
    kept. Texts are shuffled only if duplicate ids exist.
    """
    df = docs.withColumns(
        {"doc_id": F.col("doc_id").cast("long"), "text": F.col("text").cast("string")}
    )
    df = df.filter(F.col("doc_id").isNotNull())
    n_rows, n_docs, n_bytes = df.agg(
        F.count("*"), F.count_distinct("doc_id"), F.sum(F.octet_length("text"))
    ).first()
    if n_docs < n_rows:
        rank_col = unique_column_name(df, "rank")
        dedup_window = Window.partitionBy("doc_id").orderBy(
            F.desc("text"), F.to_json(F.struct("*"))
        )
        df = (
            df.withColumn(rank_col, F.row_number().over(dedup_window))
            .filter(F.col(rank_col) == 1)
            .drop(rank_col)
        )
    return Corpus(df, n_docs, n_bytes or 0)


def store(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame to shared storage and clean up its upstream shuffle files.

    This limits shuffle disk usage to one step at a time rather than a whole operator.
    """
    options = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        "spark.sql.parquet.compression.codec": "zstd",
        "parquet.compression.codec.zstd.level": "1",
    }
    with settings(df.sparkSession, options):
        return materialize(df)


def join_skewed_aggregate(df: DataFrame, agg_df: DataFrame, key: str) -> DataFrame:
    """Join a DataFrame that may be skewed on `key` to an aggregate grouped by that key.

    Spark would otherwise reuse the aggregate's partitioning, which prevents it from splitting a hot key.
    Passing the key through a generator hides that partitioning from the planner.
    """
    return df.join(with_pushdown_barrier(agg_df, key, F.col(key)), key)


def split_by_id_bitmap(
    df: DataFrame, ids_df: DataFrame, key: str = "doc_id"
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose integer `key` may be in `ids_df` and rows whose key definitely is not.

    Only the former need to be shuffled for a join. The bitmap has a fixed size, so its false positive rate
    rises as it fills, and it matches every row once it holds a few hundred million keys.
    """
    bucket_col = unique_column_name(df, "place")
    bits_col = unique_column_name(df, "bits")
    bucket = F.pmod(F.xxhash64(F.shiftright(key, 6)), F.lit(BITMAP_ROWS))
    bit_mask = F.expr(f"shiftleft(1L, int({key} & 63))")
    bitmap = ids_df.groupBy(bucket.alias(bucket_col)).agg(
        F.bit_or(bit_mask).alias(bits_col)
    )
    joined = df.join(F.broadcast(bitmap), bucket == F.col(bucket_col), "left").drop(
        bucket_col
    )
    might_match = F.coalesce(F.col(bits_col).bitwiseAND(bit_mask) != 0, F.lit(False))
    return joined.filter(might_match).drop(bits_col), joined.filter(~might_match).drop(
        bits_col
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to the lowercase `name` until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def count_partitions(total: int, max_size: int) -> int:
    """Return the number of partitions of at most `max_size` needed to hold `total` (at least one)."""
    return max(1, -(-total // max_size))


def with_prefix_sum(
    df: DataFrame, name: str, value: Column, key: str, order: Column, n_rows: int
) -> DataFrame:
    """Add the exclusive prefix sum of `value` within each non-null `key`, in pseudorandom order.

    Rows are ordered by a hash of `order` and split into small buckets that are summed independently. A hot
    key holding most of the `n_rows` is thus spread over many tasks; only its bucket totals go to a single task.
    """
    bucket_col = unique_column_name(df, "run")
    offset_col = unique_column_name(df, "carried")
    df = df.withColumn(
        bucket_col,
        F.pmod(
            F.xxhash64(order), F.lit(max(64, count_partitions(n_rows, ROWS_PER_RUN)))
        ),
    )
    totals = df.groupBy(key, bucket_col).agg(F.sum(value).alias(offset_col))
    totals = totals.withColumn(
        offset_col,
        F.sum(offset_col).over(Window.partitionBy(key).orderBy(bucket_col))
        - F.col(offset_col),
    )
    running_window = (
        Window.partitionBy(key, bucket_col)
        .orderBy(F.xxhash64(order), order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = F.col(offset_col) + F.sum(value).over(running_window) - value
    return (
        df.join(totals, [key, bucket_col])
        .withColumn(name, prefix_sum)
        .drop(bucket_col, offset_col)
    )
