"""Find each document's n-grams that occur more than once in the corpus, with their corpus-wide counts.

There are as many n-grams as words, so one Spark row per n-gram would be several times the corpus size. Instead,
each block of documents pre-aggregates its n-grams and sends each shard one row of packed four-byte fingerprints.
The shard sums the counts across blocks and returns the repeated n-grams. An n-gram present in every document
therefore costs one entry per block. Fingerprints can collide, so counts may be overestimated but never
underestimated.
"""

import pickle
from collections.abc import Callable
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickpress.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    from_binary_array,
    row_sums,
    run_offsets,
    run_start_mask,
)
from tickpress.llm.corpus import count_partitions
from tickpress.llm.words import map_blocks

# Target shard size, which bounds task memory and the fingerprint collision rate. Larger inputs get more shards.
KEYS_PER_SHARD = 1 << 20
# Counts are stored in two bytes and saturate at this value.
MAX_COUNT = np.iinfo(np.uint16).max

_MESSAGE_SCHEMA = "shard long, block long, keys binary, counts binary, marks binary"


class RepeatedNgrams(NamedTuple):
    """A block's repeated n-grams: caller-supplied tags (`marks`), corpus-wide ids (`names`) and `counts`."""

    marks: np.ndarray
    names: np.ndarray
    counts: np.ndarray


def map_with_repeated_ngrams(
    texts: DataFrame,
    extract_ngrams: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, Any]],
    build_output: Callable[[Any, RepeatedNgrams], pa.Table],
    schema: str,
    expected_keys: int,
    mark_type: type = np.uint32,
) -> DataFrame:
    """Apply `build_output` to the repeated n-grams of each block of `texts`, whose ids must be unique.

    `extract_ngrams` returns a block's 64-bit n-gram hashes, a mark (a tag that fits `mark_type`) for each, and
    any state to pass on to `build_output`. The texts themselves are not shuffled.
    """
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_shards = max(count_partitions(expected_keys, KEYS_PER_SHARD), 2 * n_partitions)

    def build_requests(block: pa.RecordBatch) -> pa.RecordBatch:
        hashes, marks, block_state = extract_ngrams(block)
        return _build_count_requests(
            block["doc_id"][0].as_py(),
            hashes,
            marks.astype(mark_type),
            block_state,
            n_shards,
        )

    def aggregate_shard(requests: pa.Table) -> pa.Table:
        return (
            requests
            if requests["shard"][0].as_py() < 0
            else _build_count_responses(requests, mark_type)
        )

    def finalize_block(messages: pa.Table) -> pa.Table:
        return build_output(*_parse_count_responses(messages, mark_type))

    # Sort so that a retried task forms the same blocks regardless of input row order.
    requests = map_blocks(
        texts.sortWithinPartitions("doc_id"), build_requests, _MESSAGE_SCHEMA
    )
    return (
        requests.groupBy("shard")
        .applyInArrow(aggregate_shard, _MESSAGE_SCHEMA)
        .groupBy("block")
        .applyInArrow(finalize_block, schema)
    )


def _build_count_requests(
    block_id: int,
    hashes: np.ndarray,
    marks: np.ndarray,
    block_state: Any,
    n_shards: int,
) -> pa.RecordBatch:
    """Build one count request per shard, plus a pass-through state row with a negative shard number.

    Each distinct n-gram is requested once, with one of its marks. The state row holds the remaining marks.
    """
    ngram_ids = ((hashes >> 32) % n_shards << 32) | (hashes & 0xFFFFFFFF)
    order = np.argsort(ngram_ids)
    ngram_ids, marks = ngram_ids[order], marks[order]
    is_first = run_start_mask(ngram_ids)
    counts = np.diff(np.flatnonzero(is_first), append=len(ngram_ids))
    ngram_ids = ngram_ids[is_first]
    offsets = run_offsets(ngram_ids >> 32)
    requests = {
        "shard": (ngram_ids[offsets[:-1]] >> 32).view(np.int64),
        "block": np.full(len(offsets) - 1, block_id),
        "keys": to_binary_array(ngram_ids.astype(np.uint32), offsets),
        "counts": to_binary_array(
            np.minimum(counts, MAX_COUNT).astype(np.uint16), offsets
        ),
        "marks": to_binary_array(marks[is_first], offsets),
    }
    payload = pickle.dumps(
        (block_state, ngram_ids[counts > 1], counts[counts > 1] - 1, marks[~is_first])
    )
    state_row = {
        "shard": [min(block_id, ~block_id)],
        "block": [block_id],
        "keys": [b""],
        "counts": [b""],
        "marks": [payload],
    }
    return pa.concat_batches([pa.record_batch(requests), pa.record_batch(state_row)])


def _build_count_responses(requests: pa.Table, mark_type: type) -> pa.Table:
    """Filter one shard's requests to the repeated n-grams and replace their counts with corpus-wide totals."""
    keys, counts, marks, lengths = _unpack_messages(requests, mark_type)
    order = np.argsort(keys)
    key_offsets = run_offsets(keys[order])
    totals = np.empty(len(keys), np.uint16)
    totals[order] = np.repeat(
        np.minimum(row_sums(counts[order], key_offsets), MAX_COUNT),
        np.diff(key_offsets),
    )
    offsets = lengths_to_offsets(row_sums(totals > 1, lengths_to_offsets(lengths)))
    repeated = [
        to_binary_array(values[totals > 1], offsets) for values in (keys, totals, marks)
    ]
    return pa.table(
        [requests["shard"], requests["block"], *repeated], requests.column_names
    )


def _parse_count_responses(
    messages: pa.Table, mark_type: type
) -> tuple[Any, RepeatedNgrams]:
    messages = messages.sort_by("shard")
    block_state, duplicate_ids, duplicate_counts, duplicate_marks = pickle.loads(
        messages["marks"][0].as_py()
    )
    keys, totals, marks, lengths = _unpack_messages(messages[1:], mark_type)
    ngram_ids = (
        np.repeat(messages["shard"][1:].to_numpy().view(np.uint64), lengths) << 32
        | keys
    )
    indices = np.append(
        np.arange(len(ngram_ids)),
        np.repeat(np.searchsorted(ngram_ids, duplicate_ids), duplicate_counts),
    )
    return block_state, RepeatedNgrams(
        np.append(marks, duplicate_marks).astype(np.int64),
        ngram_ids[indices],
        totals[indices],
    )


def _unpack_messages(messages: pa.Table, mark_type: type) -> tuple[np.ndarray, ...]:
    """Return the concatenated keys, counts and marks of all messages, and the number of keys per message."""
    dtypes = {"keys": np.uint32, "counts": np.uint16, "marks": mark_type}
    keys, counts, marks = (
        from_binary_array(messages[name], dtype) for name, dtype in dtypes.items()
    )
    return (
        keys,
        counts,
        marks,
        pc.binary_length(messages["keys"]).to_numpy() // keys.itemsize,
    )
