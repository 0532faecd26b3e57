"""Connected components for graphs of any size and diameter."""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickpress.session import materialize, settings

# Maximum number of edges a task contracts at once. Bounds task memory regardless of partition size.
EDGES_PER_CHUNK = 500_000
# Size partitions at a fraction of a chunk so that a skewed partition still fits in a single chunk.
_TASKS_PER_CHUNK = 4


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Label each `node` in the two-column `edges` with a `component`, identified by one of its member nodes.

    Each iteration contracts every chunk of edges independently, to one root per local component. When
    different chunks assign different roots to a node, new edges connect those roots and form the next
    iteration's graph. Roots are chosen by a hash reseeded on each iteration, so even a path graph shrinks
    geometrically. Edges are partitioned by both endpoints, which spreads high-degree nodes across tasks.
    Smaller chunks need more iterations, so the graph is coalesced into fewer partitions as it shrinks.
    """
    edges = edges.toDF("node", "root")
    labels_by_level = []
    edge_count = edges.count()
    for seed in itertools.count():
        distinct_edges = edges.distinct().coalesce(
            edge_count * _TASKS_PER_CHUNK // edges_per_chunk + 1
        )
        with settings(
            edges.sparkSession,
            {"spark.sql.execution.arrow.maxRecordsPerBatch": str(edges_per_chunk)},
        ):
            roots = materialize(_contract_chunks(distinct_edges, seed))
        root_order = F.struct(F.xxhash64(F.lit(seed), "root"), "root")
        labels = roots.groupBy("node").agg(
            F.min_by("root", root_order).alias("component")
        )
        labels_by_level.append(labels)
        edges = roots.join(labels, "node").filter(F.col("root") != F.col("component"))
        edges = edges.select(
            F.col("root").alias("node"), F.col("component").alias("root")
        )
        if not (edge_count := edges.count()):
            break
    labels = labels_by_level.pop()
    for fine_labels in reversed(labels_by_level):
        coarse_labels = materialize(labels.toDF("component", "merged"))
        joined = fine_labels.join(coarse_labels, "component", "left")
        labels = joined.select(
            "node", F.coalesce("merged", "component").alias("component")
        )
    return labels


def _contract_chunks(edges: DataFrame, seed: int) -> DataFrame:
    """Within each chunk of edges, map every node to its local component's root, the node with the smallest hash."""

    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            endpoints = pa.concat_arrays(
                [batch["node"], batch["root"]]
            ).dictionary_encode()
            codes = endpoints.indices.to_numpy()
            hashes = np.empty(len(endpoints.dictionary), np.int64)
            hashes[codes] = np.concatenate([batch["node_hash"], batch["root_hash"]])
            hash_order = np.argsort(hashes)
            src, dst = np.argsort(hash_order)[codes].reshape(2, -1)
            parent = np.arange(len(hash_order))
            while (parent[src] != parent[dst]).any():
                low_root, high_root = np.sort([parent[src], parent[dst]], axis=0)
                np.minimum.at(parent, high_root, low_root)
                while (parent[parent] != parent).any():
                    parent = parent[parent]
            nodes = endpoints.dictionary.take(hash_order)
            yield pa.record_batch({"node": nodes, "root": nodes.take(parent)})

    hashed_edges = edges.withColumns(
        {f"{column}_hash": F.xxhash64(F.lit(seed), column) for column in edges.columns}
    )
    return hashed_edges.mapInArrow(contract_batches, edges.schema.toNullable())
