"""Mix sources according to target weights, in blocks of a fixed number of words.

Each source's documents are concatenated and split into blocks. Every output shard samples how many blocks
it takes from each source. A source's draws are numbered across all shards and mapped through a per-epoch
pseudorandom permutation of its blocks, so blocks are sampled without replacement within an epoch.
The blocks are then joined to the slots by index. Only sizes are shuffled until the text is requested.
"""

from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpress.llm.arrays import (
    lengths_to_row_indices,
    concat_ranges,
    mix64,
    sequence_hashes,
)
from tickpress.llm.corpus import (
    build_corpus,
    count_partitions,
    unique_column_name,
    store,
    with_prefix_sum,
)
from tickpress.llm.words import excerpt, word_count
from tickpress.operators.shaping import collect_if_small

# The source table is broadcast to every task, so exceeding this limit raises an error.
MAX_SOURCES = 1_000_000

Source = str | None
Weights = Mapping[Source, float] | Callable[[list[Source]], Mapping[Source, float]]

_SLOT_COLUMNS = ["shard", "slot", "source_no", "epoch", "block", "length"]
_SOURCES_SCHEMA = pa.schema(
    {
        "name": pa.string(),
        "source_no": pa.int64(),
        "source_size": pa.int64(),
        "target": pa.float64(),
    }
)


class SourceMixture(NamedTuple):
    """A sampled mixture of `docs`, represented as word spans.

    `sizes`: each document's `doc_id`, `source` and `size` in words, with its source's `source_size` and `target`.
    `spans`: maps the word range [`start`, `end`) of `doc_id` to `offset` within the block at `slot` of `shard`.
    `epoch` is the number of earlier complete passes over the source.
    """

    docs: DataFrame
    sizes: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return `sizes` plus `taken`, the number of words sampled from each document, including repeats."""
        sampled_counts = self.spans.groupBy("doc_id").agg(
            F.sum(F.col("end") - F.col("start")).alias("taken")
        )
        return self.sizes.join(sampled_counts, "doc_id", "left").fillna({"taken": 0})

    def documents(self) -> DataFrame:
        """Return one row per sampled document and epoch, with `text` reduced to the sampled words."""
        temp_col = unique_column_name(self.docs, "spans")
        doc_spans = self.spans.groupBy("doc_id", "epoch").agg(
            F.collect_list(F.struct("start", "end")).alias(temp_col)
        )
        sampled_docs = self.docs.join(doc_spans.drop("epoch"), "doc_id")
        return sampled_docs.withColumn(
            "text", excerpt(F.col("text"), F.col(temp_col), keep=True)["text"]
        ).drop(temp_col)

    def blocks(self) -> DataFrame:
        """Return one row per block, with `shard`, `slot`, `source`, `epoch` and the `words` array."""
        span = F.struct("shard", "slot", "epoch", "offset", "start", "end")
        doc_spans = self.spans.groupBy("doc_id").agg(
            F.collect_list(span).alias("spans")
        )
        words = F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), 0).alias(
            "words"
        )
        sampled_docs = (
            self.docs.select("doc_id", "source", "text")
            .join(doc_spans, "doc_id")
            .select("source", "spans", words)
        )
        segment = F.struct(
            "offset",
            F.slice("words", F.col("start") + 1, F.col("end") - F.col("start")).alias(
                "words"
            ),
        )
        block_groups = sampled_docs.select(
            "source", "words", F.inline("spans")
        ).groupBy("shard", "slot", "source", "epoch")
        return block_groups.agg(
            F.flatten(F.sort_array(F.collect_list(segment))["words"]).alias("words")
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: float = 3,
    block_words: int = 1024,
    blocks_per_shard: int = 4096,
    seed: int = 0,
) -> SourceMixture:
    """Sample `budget` times the corpus word count from its sources, in proportion to their `weights`.

    `weights` is a mapping, or a function that builds one from the sources (sorted by code point, null last). Null
    is a valid source, and sources without a weight are not sampled. Each source contributes its target (see
    `compute_capped_targets`) to the nearest word, so the last block of an epoch or of the sample may be partial.
    Null and empty texts have size 0. The result depends on `seed`, not on row order or partitioning. Other
    columns do not affect sampling, and null and duplicate ids are handled by `build_corpus`.
    """
    if block_words < 1 or blocks_per_shard < 1 or budget < 0 or max_epochs < 0:
        raise ValueError(
            "Blocks and shards cannot be empty, nor the budget or the epochs negative."
        )
    spark = docs.sparkSession
    corpus = build_corpus(docs)
    doc_sizes = store(
        corpus.rows.select(
            "doc_id",
            F.col("source").cast("string"),
            word_count(F.col("text")).alias("size"),
        )
    )
    totals = collect_if_small(
        doc_sizes.groupBy("source").agg(F.sum("size")), MAX_SOURCES
    )
    if totals is None:
        raise ValueError(f"A mix has at most {MAX_SOURCES:,} sources.")
    totals = dict(sorted(totals, key=lambda row: (row.source is None, row.source)))
    weights = weights(list(totals)) if callable(weights) else weights
    targets = compute_capped_targets(
        totals, weights, budget * sum(totals.values()), max_epochs
    )

    columns = [
        list(totals),
        range(len(totals)),
        list(totals.values()),
        list(targets.values()),
    ]
    sources = spark.createDataFrame(pa.table(columns, schema=_SOURCES_SCHEMA))
    doc_sizes = doc_sizes.join(
        F.broadcast(sources), F.col("source").eqNullSafe(F.col("name"))
    ).drop("name")

    source_sizes = np.array(columns[2], np.int64)
    quotas = np.rint(columns[3]).astype(np.int64)
    slots = _sample_slots(
        spark, source_sizes, quotas, block_words, blocks_per_shard, seed
    )
    # Force a sort-merge join: Spark would underestimate the slots as one row per shard and broadcast them.
    assigned_blocks = _split_into_blocks(doc_sizes, block_words, corpus.n_docs).join(
        slots.hint("merge"), ["source_no", "block"]
    )
    end = F.least("size", F.col("start") + F.col("length") - F.col("offset")).alias(
        "end"
    )
    spans = assigned_blocks.filter("offset < length").select(
        "shard", "slot", "offset", "epoch", "doc_id", "start", end
    )
    return SourceMixture(corpus.rows, doc_sizes.drop("source_no"), spans)


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: float,
    max_epochs: float,
) -> dict[Source, float]:
    """Allocate `total` by weight, capping each source at `max_epochs` times its size and redistributing the excess."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("Weights cannot be negative.")
    targets = dict.fromkeys(sizes, 0.0)
    weighted_sources = [source for source in sizes if weights.get(source, 0) > 0]
    remaining_weight = sum(weights[source] for source in weighted_sources)
    for source in sorted(
        weighted_sources, key=lambda source: sizes[source] / weights[source]
    ):
        allocation = total * weights[source] / max(remaining_weight, weights[source])
        targets[source] = float(min(allocation, max_epochs * sizes[source]))
        total = total - targets[source]
        remaining_weight = remaining_weight - weights[source]
    return targets


def sample_shard_counts(
    block_counts: np.ndarray, shard: int, n_shards: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per source, the number of blocks assigned to earlier shards and the number assigned to this shard.

    The counts are multinomial, sampled by bisecting the shard range with seeded binomial draws. Any task can
    therefore compute any shard independently, and the counts still sum exactly to each source's total.
    """
    low = 0
    high = n_shards
    offsets = np.zeros_like(block_counts)
    while high - low > 1:
        middle = (low + high) // 2
        left_counts = np.random.default_rng([seed, low, high]).binomial(
            block_counts, (middle - low) / (high - low)
        )
        if shard < middle:
            high, block_counts = middle, left_counts
        else:
            low = middle
            block_counts = block_counts - left_counts
            offsets = offsets + left_counts
    return offsets, block_counts


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through the pseudorandom permutation of `range(size)` selected by its key.

    Uses a Feistel network over the next power of four, with cycle walking for out-of-range values.
    """
    values = indices.astype(np.uint64)
    sizes = sizes.astype(np.uint64)
    half_bits = (np.frexp(sizes)[1].astype(np.uint64) + 1) // 2
    pending = np.arange(len(values))
    while len(pending):
        bits = half_bits[pending]
        mask = (1 << bits) - 1
        left = values[pending] >> bits
        right = values[pending] & mask
        for round_idx in range(4):
            left, right = (
                right,
                left ^ mix64(mix64(keys[pending] + round_idx) ^ right) & mask,
            )
        values[pending] = left << bits | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.view(np.int64)


def _split_into_blocks(
    doc_sizes: DataFrame, block_words: int, n_docs: int
) -> DataFrame:
    """Return one row per document and `block` it overlaps, with its first word there (`start`) and that word's `offset`."""
    non_empty_docs = doc_sizes.filter("size > 0").select("doc_id", "source_no", "size")
    doc_offsets = with_prefix_sum(
        non_empty_docs, "before", F.col("size"), "source_no", F.col("doc_id"), n_docs
    )
    block_range = F.expr(
        f"sequence(before div {block_words}, (before + size - 1) div {block_words})"
    )
    relative_offset = F.col("before") - F.col("block") * block_words
    positions = {
        "start": F.greatest(-relative_offset, F.lit(0)),
        "offset": F.greatest(relative_offset, F.lit(0)),
    }
    return (
        doc_offsets.withColumn("block", F.explode(block_range))
        .withColumns(positions)
        .drop("before")
    )


def _sample_slots(
    spark: SparkSession,
    sizes: np.ndarray,
    quotas: np.ndarray,
    block_words: int,
    blocks_per_shard: int,
    seed: int,
) -> DataFrame:
    """Return one row per shard slot, with the source block assigned to it and the number of words to take."""
    full_blocks = sizes // block_words
    blocks_per_epoch = -(-sizes // block_words)
    full_epochs, remainder = np.divmod(quotas, np.maximum(sizes, 1))
    required_blocks = full_epochs * blocks_per_epoch - (-remainder // block_words)
    n_shards = count_partitions(int(required_blocks.sum()), blocks_per_shard)

    def sample_shard(shard: int) -> pa.RecordBatch:
        offsets, counts = sample_shard_counts(required_blocks, shard, n_shards, seed)
        source = lengths_to_row_indices(counts)
        epoch, position = np.divmod(
            concat_ranges(offsets, counts), blocks_per_epoch[source]
        )
        keys = sequence_hashes(
            [
                mix64(part.view(np.uint64))
                for part in (source, epoch, np.full_like(source, seed))
            ]
        )
        # The partial block stays last in its epoch, so the word count before any position is known.
        block = position.copy()
        is_full = position < full_blocks[source]
        block[is_full] = permute(
            position[is_full], full_blocks[source][is_full], keys[is_full]
        )
        remaining_words = (
            np.minimum(sizes[source], quotas[source] - epoch * sizes[source])
            - position * block_words
        )
        slot = np.random.default_rng([seed, shard, shard + 1]).permutation(len(source))
        length = np.minimum(remaining_words, block_words)
        return pa.record_batch(
            [np.full_like(slot, shard), slot, source, epoch, block, length],
            _SLOT_COLUMNS,
        )

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            sample_shard(shard)
            for batch in batches
            for shard in batch["id"].to_pylist()
        )

    n_partitions = min(n_shards, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return spark.range(n_shards, numPartitions=n_partitions).mapInArrow(
        sample_partition, ", ".join(f"{name} long" for name in _SLOT_COLUMNS)
    )
