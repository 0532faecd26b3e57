"""Assign documents to shards balanced by bytes, words and rows, using vector bin packing.

Documents with identical text form a group, represented as a vector of those three measures. In descending
order of size, each group goes to the shard whose remaining capacity has the highest dot product with it
(Panigrahy et al., "Heuristics for Vector Bin Packing", 2011). The few groups heavy enough to cause skew are
placed first, on the driver. The rest are hashed into buckets ("lanes") that are packed in parallel, each
into its share of the remaining capacity.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickpress.functions.expressions import digest, quoted
from tickpress.llm.corpus import (
    count_partitions,
    unique_column_name,
    store,
    with_prefix_sum,
)
from tickpress.llm.words import word_count

MEASURES = ("bytes", "words", "rows")
# Per-row overhead in addition to the text: the document id.
ROW_BYTES = 8
GROUPS_PER_LANE = 50_000
# A group is heavy above this fraction of a shard in any measure, so there are at most 3 * 32 heavy groups per shard.
HEAVY = 1 / 32
# Duplicates share a shard unless they exceed both this row count and this many shards' capacity.
SPLIT_ROWS, SPLIT_SHARDS = 100, 1.5
# An oversized group is salted into this many subgroups per shard.
PARTS_PER_SHARD = 16


def assign_shards(
    docs: DataFrame, num_shards: int, weights: Sequence[float] = (1.0, 0.25, 0.01)
) -> DataFrame:
    """Add each row's `size` in bytes, its `shard`, and its `slot`, a contiguous 0-based index within the shard.

    `weights` sets the relative priority of bytes, words and rows when they cannot all be balanced. Rows with
    identical text share a shard, unless the group is oversized (see SPLIT_ROWS) and is salted by id. Null
    texts form one group and empty texts another, at ROW_BYTES per row. Every row is assigned, including
    duplicates and rows with a null id. Ties go to the lower shard, and the result is independent of row order
    and partitioning. Other columns are preserved unless their names collide with the new ones.
    """
    if num_shards < 1:
        raise ValueError("There is at least one shard.")
    docs = docs.drop("size", "shard", "slot")
    group_col = unique_column_name(docs, "digest")
    text = F.col("text").cast("string")
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES

    def aggregate_by(group_key: Column) -> DataFrame:
        doc_sizes = docs.select(
            group_key.alias("digest"),
            size.alias("bytes"),
            word_count(text).alias("words"),
        )
        aggregations = [
            F.sum("bytes").alias("bytes"),
            F.sum("words").alias("words"),
            F.count("*").alias("rows"),
        ]
        return store(doc_sizes.groupBy("digest").agg(*aggregations))

    group_key = digest(text)
    groups = aggregate_by(group_key)
    capacity = np.array(
        [
            max(total or 0, 1) / num_shards
            for total in groups.agg(*map(F.sum, MEASURES)).first()
        ]
    )
    is_oversized = (F.col("rows") > SPLIT_ROWS) & (
        _dominant_share(capacity) > SPLIT_SHARDS
    )
    if oversized_keys := [
        bytes(row.digest) for row in groups.filter(is_oversized).collect()
    ]:
        salt = F.pmod(F.hash("doc_id"), F.lit(PARTS_PER_SHARD * num_shards)).cast(
            "string"
        )
        group_key = F.concat(
            group_key,
            F.when(group_key.isin(oversized_keys), salt).otherwise("").cast("binary"),
        )
        groups = aggregate_by(group_key)
    assignments = store(
        _assign_groups_to_shards(groups, capacity, num_shards, np.array(weights))
    )

    assigned_df = docs.withColumns({"size": size, group_col: group_key}).join(
        assignments.toDF(group_col, "shard"), group_col
    )
    assigned_df = with_prefix_sum(
        assigned_df,
        "slot",
        F.lit(1),
        "shard",
        F.struct("doc_id", group_col),
        int(capacity[-1]),
    )
    return assigned_df.select(*map(quoted, docs.columns), "size", "shard", "slot")


def write_shards(assigned_df: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by shard. Reading a shard's files in name order gives slot order."""
    assigned_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def place_by_dot_product(
    demands: np.ndarray, free_capacity: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the shard for each demand vector. `free_capacity` has one vector per shard and is updated in place."""
    weighted_demands = demands * weights
    assignments = np.empty(len(demands), np.int32)
    for item in np.argsort(-weighted_demands.sum(axis=1), kind="stable"):
        assignments[item] = shard = (free_capacity @ weighted_demands[item]).argmax()
        free_capacity[shard] -= demands[item]
    return assignments


def _dominant_share(capacity: np.ndarray) -> Column:
    """Return a group's largest ratio of size to shard capacity across all measures."""
    return F.greatest(
        *(F.col(name) / float(limit) for name, limit in zip(MEASURES, capacity))
    )


def _assign_groups_to_shards(
    groups: DataFrame, capacity: np.ndarray, num_shards: int, weights: np.ndarray
) -> DataFrame:
    """Return the `digest` and assigned `shard` of each group."""

    def compute_demands(table: pa.Table) -> np.ndarray:
        return np.column_stack([table[name].to_numpy() for name in MEASURES]) / capacity

    def pack_groups(table: pa.Table, free_capacity: np.ndarray) -> pa.Table:
        return pa.table(
            {
                "digest": table["digest"],
                "shard": place_by_dot_product(
                    compute_demands(table), free_capacity, weights
                ),
            }
        )

    is_heavy, remaining = _dominant_share(capacity) > HEAVY, np.ones(
        (num_shards, len(MEASURES))
    )
    heavy_assignments = pack_groups(
        groups.filter(is_heavy).toArrow().sort_by("digest"), remaining
    )
    remaining = remaining.clip(min=1e-9)

    def pack_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("digest")
        return pack_groups(
            bucket,
            remaining / remaining.sum(axis=0) * compute_demands(bucket).sum(axis=0),
        )

    num_buckets = count_partitions(
        groups.count(), max(GROUPS_PER_LANE, PARTS_PER_SHARD * num_shards)
    )
    light_groups = groups.filter(~is_heavy).withColumn(
        "lane", F.pmod(F.xxhash64("digest"), F.lit(num_buckets))
    )
    light_assignments = light_groups.groupBy("lane").applyInArrow(
        pack_bucket, "digest binary, shard int"
    )
    return light_assignments.unionByName(
        groups.sparkSession.createDataFrame(heavy_assignments, light_assignments.schema)
    )
