"""Pack tokenized documents into fixed-capacity sequences using hierarchical best-fit bin packing.

Each task packs its own pieces with best-fit decreasing. Nearly full sequences are final, and their tokens
are never shuffled. Underfull sequences are then treated as items and repacked in progressively fewer
groups. Only their sizes are shuffled between the levels of this merge tree.
"""

import bisect
import itertools
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickpress.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
)
from tickpress.llm.corpus import count_partitions, store
from tickpress.llm.tokens import Encoder, load_tokenizer
from tickpress.llm.words import BLOCK_BYTES, blocks, sanitize_utf8

# Number of tokens a task packs at a time. Bounds memory usage regardless of partition size.
TOKENS_PER_PACK = 4 << 20
# Sequences per group in the merge tree: FIRST_GROUP at the leaves, times FAN_IN per level, up to LARGEST_GROUP.
FIRST_GROUP = 1 << 13
FAN_IN = 16
LARGEST_GROUP = 1 << 19


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | Path,
    eos_id: int,
    capacity: int = 1024,
    nearly_full: float = 0.995,
) -> DataFrame:
    """Tokenize each text, append `eos_id`, and pack the result into sequences of at most `capacity` tokens.

    Only documents longer than `capacity` are split: the first piece holds the remainder and the rest are full.
    Returns one row per piece: `doc_id`, `piece` (0-based), `start` (token offset in the document), `length`,
    `ids` (little-endian unsigned 32-bit integers), `sequence_id` and `offset` (position in the sequence).

    A null or empty text is just `eos_id`. Every row is packed: duplicates are not removed, and null ids are
    preserved. Pieces of equal length are packed in input order. Other columns are ignored.
    """
    if capacity < 1 or not 0 < nearly_full <= 1:
        raise ValueError(
            "The capacity is at least 1, and nearly_full is a share above 0."
        )
    tokenizer = docs.sparkSession.sparkContext.broadcast(load_tokenizer(tokenizer_path))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(*tokenizer.value)
        base_id = TaskContext.get().partitionId() << 36
        piece_batches = (
            _pieces(block, encoder, eos_id, capacity)
            for block in blocks(batches, 2 * BLOCK_BYTES)
        )
        for pieces in _rebatch_by_tokens(piece_batches):
            bins, offsets, bin_loads = best_fit_decreasing(
                pieces["length"].to_numpy(), capacity
            )
            for name, values in {
                "sequence_id": base_id + bins,
                "offset": offsets,
                "fill": bin_loads[bins],
            }.items():
                pieces = pieces.append_column(name, pa.array(values))
            base_id += len(bin_loads)
            yield from pieces.to_batches()

    texts = docs.select(
        F.col("doc_id").cast("long"), sanitize_utf8(F.col("text")).alias("text")
    )
    schema = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long, fill long"
    pieces = store(texts.mapInArrow(pack_partition, schema))
    is_underfull = F.col("fill") < nearly_full * capacity
    moves = _merge_underfull_sequences(
        pieces.filter(is_underfull & (F.col("offset") == 0)), capacity, nearly_full
    )
    remapped_pieces = _remap_sequences(
        pieces.filter(is_underfull), moves, "sequence_id"
    )
    return pieces.filter(~is_underfull).unionByName(remapped_pieces).drop("fill")


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated `ids` and its pieces' `doc_ids` and `lengths` in order."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("parts")
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
        "ids"
    )
    metadata_cols = [
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.length").alias("lengths"),
    ]
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select("sequence_id", ids, *metadata_cols)
    )


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack items with best-fit decreasing. Return each item's bin, its offset in that bin, and each bin's load."""
    bins = np.empty(len(sizes), np.int64)
    offsets = np.empty(len(sizes), np.int64)
    bin_loads = []
    free_spaces = []
    bins_by_free_space = {}
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        best_fit_idx = bisect.bisect_left(free_spaces, size)
        if best_fit_idx == len(free_spaces):
            bin_id = len(bin_loads)
            bin_loads.append(0)
        else:
            bin_id = bins_by_free_space[free_spaces[best_fit_idx]].pop()
            if not bins_by_free_space[free_spaces[best_fit_idx]]:
                del bins_by_free_space[free_spaces.pop(best_fit_idx)]
        bins[item], offsets[item] = bin_id, bin_loads[bin_id]
        bin_loads[bin_id] += size
        free_space = capacity - bin_loads[bin_id]
        if free_space not in bins_by_free_space:
            bisect.insort(free_spaces, free_space)
        bins_by_free_space.setdefault(free_space, []).append(bin_id)
    return bins, offsets, np.array(bin_loads, np.int64)


def _pieces(
    block: pa.RecordBatch, encoder: Encoder, eos_id: int, capacity: int
) -> pa.RecordBatch:
    ids, bounds = encoder.encode(block["text"])
    ids = np.insert(ids, bounds[1:], eos_id).astype("<u4", copy=False)
    lengths = np.diff(bounds) + 1
    piece_counts = -(-lengths // capacity)
    row_indices = lengths_to_row_indices(piece_counts)
    piece_indices = concat_ranges(0, piece_counts)
    ends = (
        lengths[row_indices]
        - (piece_counts[row_indices] - 1 - piece_indices) * capacity
    )
    starts = np.maximum(ends - capacity, 0)
    pieces = {
        "doc_id": block["doc_id"].take(row_indices),
        "piece": piece_indices.astype(np.int32),
        "start": starts,
        "length": ends - starts,
        "ids": to_binary_array(ids, lengths_to_offsets(ends - starts)),
    }
    return pa.record_batch(pieces)


def _rebatch_by_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine batches of pieces into tables of about TOKENS_PER_PACK tokens."""
    buffer, n_tokens = [], 0
    for batch in batches:
        buffer.append(batch)
        n_tokens += batch["length"].to_numpy().sum()
        if n_tokens >= TOKENS_PER_PACK:
            yield pa.Table.from_batches(buffer)
            buffer, n_tokens = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _merge_underfull_sequences(
    sequences: DataFrame, capacity: int, nearly_full: float
) -> DataFrame:
    """Map each underfull sequence (`item`) to the sequence it is merged into (`target`) and its `offset` there.

    Merging ends once a single group remains. If too many sequences stay underfull for that (e.g. all are just over
    half full), they are rehashed into new groups until a level reduces their count by less than 0.1%.
    """

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("item")
        items = group["item"].to_numpy()
        bins, offsets, bin_loads = best_fit_decreasing(
            group["fill"].to_numpy(), capacity
        )
        target_ids = np.empty(len(bin_loads), np.int64)
        target_ids[bins[offsets == 0]] = items[offsets == 0]
        return pa.table(
            {
                "item": items,
                "target": target_ids[bins],
                "offset": offsets,
                "fill": bin_loads[bins],
            }
        )

    items, levels = sequences.select(F.col("sequence_id").alias("item"), "fill"), []
    count = items.count()
    for level in itertools.count():
        group_size = min(FIRST_GROUP * FAN_IN**level, LARGEST_GROUP)
        group_key = F.pmod(
            F.xxhash64("item", F.lit(level)), F.lit(count_partitions(count, group_size))
        )
        groups = items.withColumn("group", group_key).groupBy("group")
        levels.append(
            store(
                groups.applyInArrow(
                    pack_group, "item long, target long, offset long, fill long"
                )
            )
        )
        if count <= group_size:
            break
        items = (
            levels[-1]
            .filter("offset = 0")
            .filter(F.col("fill") < nearly_full * capacity)
            .select("item", "fill")
        )
        prev_count, count = count, items.count()
        if group_size == LARGEST_GROUP and count > 0.999 * prev_count:
            break
    moves = levels.pop()
    for lower_level in reversed(levels):
        moves = _remap_sequences(lower_level, moves, "target")
    return moves


def _remap_sequences(rows: DataFrame, moves: DataFrame, sequence_col: str) -> DataFrame:
    """Update `sequence_col` and `offset` for rows whose sequence was merged into another."""
    mapping = moves.select("item", "target", "offset").toDF(
        sequence_col, "moved_to", "shift"
    )
    updates = {
        sequence_col: F.coalesce("moved_to", sequence_col),
        "offset": F.col("offset") + F.coalesce("shift", F.lit(0)),
    }
    return (
        rows.join(mapping, sequence_col, "left")
        .withColumns(updates)
        .drop("moved_to", "shift")
    )
