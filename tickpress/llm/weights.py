"""Sum the model weights of each document's words or n-grams.

The model is a table of any size and is joined shard by shard. Its hot keys would skew that join and account
for most of the shuffle, so a bounded number of them are broadcast and looked up map-side. Each shard gets
more replicas as the corpus grows, and each block of documents queries one replica. This spreads the load
over many tasks even for a key that is rare in the model but very frequent in the corpus.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickpress.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_row_indices,
    row_sums,
    run_offsets,
)
from tickpress.llm.corpus import Corpus, count_partitions
from tickpress.llm.words import map_blocks

BROADCAST_KEYS = 1 << 18
KEYS_PER_SHARD = 1 << 18
# Each shard replica serves lookups for about this many bytes of text.
BYTES_PER_TASK = 128 << 20
# Size of the bitmap that filters out keys missing from the model. Saturation only adds false positives.
FILTER_BITS = 1 << 26

# Weights are summed as fixed-point integers in this unit, so the results do not depend on task order.
_UNIT = 2.0**-32

_QUESTION = "shard long, block long, ids array<long>, counts array<long>, keys array<long>, values array<long>"


def sum_weights(
    corpus: Corpus,
    extract_keys: Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]],
    model: DataFrame,
    weight_cols: Sequence[str],
    mostly_absent: bool = False,
) -> DataFrame:
    """Return each `doc_id` with its `n_tokens` and the sum of each column in `weight_cols` over its keys.

    `extract_keys` takes a block of texts and returns their concatenated 64-bit keys, the key count per text
    and the token count per text. `model` must be materialized, with one row per `key` and its expected
    frequency in `uses`. Missing keys have weight 0; set `mostly_absent` to filter them out before the shuffle.
    """
    sc = model.sparkSession.sparkContext
    width = len(weight_cols) + 1
    # The first element of `values` is reserved for the token count.
    values = F.array(
        F.lit(0), *(F.rint(F.col(name) / _UNIT).cast("long") for name in weight_cols)
    )
    is_hot, num_cold_keys = _select_hot_keys(model)
    hot_entries, cold_entries = (
        model.where(condition).select("key", values.alias("values"))
        for condition in (is_hot, ~is_hot)
    )
    num_shards = count_partitions(num_cold_keys, KEYS_PER_SHARD)
    num_replicas = count_partitions(corpus.n_bytes, num_shards * BYTES_PER_TASK)

    hot_entries = hot_entries.toArrow()
    key_filter = _build_key_bitmap(model) if mostly_absent else None
    broadcast_lookup = sc.broadcast(
        (
            pd.Index(hot_entries["key"].to_numpy()),
            _flatten_to_numpy(hot_entries["values"]),
            key_filter,
        )
    )

    def build_requests(block: pa.RecordBatch) -> pa.RecordBatch:
        """Build one request row per shard with each document's keys in it, plus one row with the hot key sums."""
        index, hot_values, bitmap = broadcast_lookup.value
        keys, counts, token_counts = extract_keys(block["text"])
        keys = keys.view(np.int64)
        ids = block["doc_id"].to_numpy()
        if bitmap is not None:
            passes_filter = (
                bitmap[(keys & FILTER_BITS - 1) >> 6] >> (keys & 63) & 1
            ).astype(bool)
            keys = keys[passes_filter]
            counts = row_sums(passes_filter, lengths_to_offsets(counts))
        hot_indices = index.get_indexer(keys)
        sums = _sum_at_indices(
            hot_values.reshape(-1, width), hot_indices, lengths_to_offsets(counts)
        )
        sums[:, 0] = token_counts
        keys = keys[hot_indices < 0]
        rows = lengths_to_row_indices(counts)[hot_indices < 0]
        sort_keys = keys % num_shards * len(ids) + rows
        order = np.argsort(sort_keys)
        doc_offsets = run_offsets(sort_keys[order])
        shard_ids, rows = np.divmod(sort_keys[order][doc_offsets[:-1]], len(ids))
        shard_offsets = run_offsets(shard_ids)
        request_offsets = np.append(shard_offsets, len(rows) + len(ids))
        columns = {
            "shard": np.append(shard_ids[shard_offsets[:-1]], ids[0] % num_shards),
            "block": np.full(len(shard_offsets), ids[0]),
            "ids": to_list_array(np.append(ids[rows], ids), request_offsets),
            "counts": to_list_array(
                np.pad(np.diff(doc_offsets), (0, len(ids))), request_offsets
            ),
            "keys": to_list_array(
                keys[order], np.append(doc_offsets[shard_offsets], len(keys))
            ),
            "values": to_list_array(
                sums.ravel(), np.pad([sums.size], (len(shard_offsets), 0))
            ),
        }
        return pa.record_batch(columns)

    def process_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sum the weights of the requested keys. Each shard's row, marked by a null `block`, precedes its requests."""
        index = pd.Index(np.empty(0, np.int64))
        shard_values = np.empty(0, np.int64)
        for batch in batches:
            is_shard = batch["block"].is_null().to_numpy(zero_copy_only=False)
            shard_offsets = run_offsets(np.cumsum(is_shard))
            for start, end in zip(shard_offsets, shard_offsets[1:]):
                if is_shard[start]:
                    index = pd.Index(batch["keys"][start].values.to_numpy())
                    shard_values = batch["values"][start].values.to_numpy()
                requests = batch[start + is_shard[start] : end]
                counts = _flatten_to_numpy(requests["counts"])
                sums = _sum_at_indices(
                    shard_values.reshape(-1, width),
                    index.get_indexer(_flatten_to_numpy(requests["keys"])),
                    lengths_to_offsets(counts),
                )
                sums[counts == 0] = _flatten_to_numpy(requests["values"]).reshape(
                    -1, width
                )
                row_offsets = (
                    lengths_to_offsets(requests["ids"].value_lengths().to_numpy())
                    * width
                )
                yield requests.select(["block", "ids"]).append_column(
                    "values", to_list_array(sums.ravel(), row_offsets)
                )

    def merge_partial_sums(responses: pa.Table) -> pa.Table:
        ids = _flatten_to_numpy(responses["ids"])
        sums = _flatten_to_numpy(responses["values"]).reshape(-1, width)
        order = np.argsort(ids)
        doc_offsets = run_offsets(ids[order])
        token_counts, *totals = row_sums(sums[order], doc_offsets).T
        columns = [
            ids[order][doc_offsets[:-1]],
            token_counts,
            *(total * _UNIT for total in totals),
        ]
        return pa.table(columns, ["doc_id", "n_tokens", *weight_cols])

    # Sort so that a retried task builds the same blocks regardless of input row order.
    requests_df = map_blocks(
        corpus.texts.sortWithinPartitions("doc_id"), build_requests, _QUESTION
    )
    requests_df = requests_df.withColumn(
        "copy", F.pmod(F.hash("block"), F.lit(num_replicas))
    )
    combined_df = requests_df.unionByName(
        _build_shard_rows(cold_entries, num_shards, num_replicas),
        allowMissingColumns=True,
    )
    combined_df = combined_df.repartition("shard", "copy").sortWithinPartitions(
        "shard", F.col("block").isNotNull()
    )
    responses_df = combined_df.mapInArrow(
        process_requests, "block long, ids array<long>, values array<long>"
    )
    schema = ", ".join(
        ["doc_id long, n_tokens long", *(f"{name} double" for name in weight_cols)]
    )
    return responses_df.groupBy("block").applyInArrow(merge_partial_sums, schema)


def _flatten_to_numpy(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def _sum_at_indices(
    values: np.ndarray, indices: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Sum `values` at `indices` for each row delimited by `offsets`, skipping indices of -1."""
    is_found = indices >= 0
    return row_sums(
        values.take(indices[is_found], axis=0),
        lengths_to_offsets(row_sums(is_found, offsets)),
    )


def _select_hot_keys(model: DataFrame) -> tuple[Column, int]:
    """Return a predicate matching at most BROADCAST_KEYS frequently used keys, and the number of remaining keys."""
    frequency_bin = F.floor(4 * F.log2(F.greatest("uses", F.lit(1))))
    histogram = dict(model.groupBy(frequency_bin).count().collect())
    min_bin = max(histogram, default=0) + 1
    num_hot_keys = 0
    while (
        min_bin > 1 and num_hot_keys + histogram.get(min_bin - 1, 0) <= BROADCAST_KEYS
    ):
        min_bin -= 1
        num_hot_keys += histogram.get(min_bin, 0)
    return frequency_bin >= min_bin, sum(histogram.values()) - num_hot_keys


def _build_key_bitmap(model: DataFrame) -> np.ndarray:
    """Build a membership bitmap of FILTER_BITS bits, indexed by the low bits of the model's keys."""
    word_index = F.shiftright(F.col("key").bitwiseAND(FILTER_BITS - 1), 6).alias(
        "place"
    )
    bitmap_words = (
        model.groupBy(word_index)
        .agg(F.expr("bit_or(shiftleft(1L, int(key & 63)))").alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(FILTER_BITS // 64, np.int64)
    bitmap[bitmap_words["place"].to_numpy()] = bitmap_words["bits"].to_numpy()
    return bitmap


def _build_shard_rows(
    entries: DataFrame, num_shards: int, num_replicas: int
) -> DataFrame:
    """Return one row per shard replica, containing all of the shard's `keys` and `values`."""
    shard = F.pmod("key", F.lit(num_shards)).alias("shard")
    shards_df = entries.groupBy(shard).agg(
        F.collect_list(F.struct("key", "values")).alias("entries")
    )
    replica = F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1))).alias("copy")
    return shards_df.select(
        "shard",
        F.col("entries.key").alias("keys"),
        F.flatten("entries.values").alias("values"),
        replica,
    )
