"""Remove passages that already occur in an earlier document, using a compacted De Bruijn graph.

Each window of k words is an edge from the node of its first k - 1 words to the node of its last k - 1. A
node is a junction if its visits do not all use the same incoming and outgoing edges. A path between
junctions cannot branch, so a document that contains one of its edges contains all of them, and the path can
be deduplicated as one span. A long passage shared by a million documents then costs one row per document
instead of one per word.

1. Minimizers identify the candidate spans that could contain a duplicate edge. Only these enter the graph.
2. An aggregation finds the junctions, and a join splits the candidate spans there into nonbranching paths.
3. Each path is read back from its source offsets, and is a duplicate only if a path in an earlier document
   has the same cryptographic digest. A collision between node hashes only adds an extra split.
"""

import functools
import hashlib
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickpress.llm.arrays import (
    to_list_array,
    occurrences,
    lengths_to_row_indices,
    run_offsets,
    run_start_mask,
    sequence_hashes,
    sliding_window_columns,
)
from tickpress.llm.corpus import (
    Corpus,
    build_corpus,
    unique_column_name,
    split_by_id_bitmap,
    store,
    join_skewed_aggregate,
)
from tickpress.llm.frequencies import (
    MAX_COUNT,
    RepeatedNgrams,
    map_with_repeated_ngrams,
)
from tickpress.llm.words import BLOCK_BYTES, TokenizedTexts, excerpt, map_blocks

WINDOW = 13

_SPAN = "doc_id long, start long, end long, digest binary"


def remove_duplicate_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove every run of `window` consecutive words that also occurs in a document with a smaller id.

    Returns the documents with the remaining `text`, the original `n_words`, and `n_removed`. Words are
    compared exactly, ignoring the whitespace between them. Duplicates within a document are kept. Null and
    empty texts are unchanged, and a text with every word removed becomes empty. Other columns are preserved
    unless their names collide with the two new ones. Null and duplicate ids are handled by `build_corpus`.
    """
    corpus = build_corpus(docs)
    temp_col = unique_column_name(docs, "spans")
    spans = (
        _find_duplicate_spans(corpus, window)
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "end")).alias(temp_col))
    )
    spans = store(spans)
    affected_df, unaffected_df = split_by_id_bitmap(corpus.rows, spans)
    df = affected_df.join(spans, "doc_id", "left").unionByName(
        unaffected_df, allowMissingColumns=True
    )
    df = df.withColumn(temp_col, excerpt(F.col("text"), F.col(temp_col), keep=False))
    cleaned = F.col(temp_col)
    output_columns = {
        "text": cleaned["text"],
        "n_words": cleaned["n_words"],
        "n_removed": cleaned["n_words"] - cleaned["n_kept"],
    }
    return df.withColumns(output_columns).drop(temp_col)


def find_duplicate_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Return the spans that `remove_duplicate_spans` removes, each with the location of an earlier occurrence.

    Words [`start`, `end`) of `doc_id` match the words beginning at `source_start` in `source_id`. Word offsets
    are 0-based. Spans have at least `window` words and may overlap.
    """
    return _find_duplicate_spans(build_corpus(docs.select("doc_id", "text")), window)


def _find_duplicate_spans(corpus: Corpus, window: int) -> DataFrame:
    if window < 2:
        raise ValueError("A window has at least two words.")
    # Resolve exact duplicates of earlier candidate spans up front, since they add nothing to the graph.
    candidate_spans = store(
        _with_first_occurrence(store(_find_candidate_spans(corpus, window)))
    )
    is_duplicate = F.col("source_id") < F.col("doc_id")
    paths = _with_first_occurrence(
        store(
            _split_into_nonbranching_paths(
                candidate_spans.filter(~is_duplicate), window
            )
        )
    )
    duplicate_spans = (
        candidate_spans.drop("text").unionByName(paths).filter(is_duplicate)
    )
    return duplicate_spans.select("doc_id", "start", "end", "source_id", "source_start")


def _with_first_occurrence(spans: DataFrame) -> DataFrame:
    """Add the `source_id` and `source_start` of the first span in the corpus with the same words."""
    location = F.struct(
        F.col("doc_id").alias("source_id"), F.col("start").alias("source_start")
    )
    first_occurrences = (
        spans.groupBy("digest")
        .agg(F.min(location).alias("first"))
        .select("digest", "first.*")
    )
    return join_skewed_aggregate(spans, first_occurrences, "digest")


def _find_candidate_spans(corpus: Corpus, window: int) -> DataFrame:
    """Return spans, with their `text`, that together cover every window shared by two documents.

    Identical windows have the same minimizer: the shorter n-gram within them that has the smallest hash.
    Adjacent windows usually share it, so counting minimizers needs two fifths as many entries as counting
    windows. Shorter minimizers would need even fewer, but would pull every common phrase into the graph.
    """
    ngram_size = window - window // 4
    ngrams_per_window = window - ngram_size + 1

    def extract_minimizers(block: pa.RecordBatch):
        words = TokenizedTexts(block["text"])
        hashes = sequence_hashes(sliding_window_columns(words.hashes(), ngram_size))
        min_hashes = functools.reduce(
            np.minimum, sliding_window_columns(hashes, ngrams_per_window)
        )
        is_window_start = np.zeros(len(min_hashes), bool)
        is_minimizer = np.zeros(len(hashes), bool)
        is_window_start[words.window_starts(window)[0]] = True
        for mask, candidates in zip(
            sliding_window_columns(is_minimizer, ngrams_per_window),
            sliding_window_columns(hashes, ngrams_per_window),
        ):
            mask |= is_window_start & (candidates == min_hashes)
        return (
            hashes[is_minimizer],
            np.flatnonzero(is_minimizer),
            (block["doc_id"].to_numpy(), words.bounds),
        )

    def expand_to_spans(
        metadata: tuple[np.ndarray, np.ndarray], repeats: RepeatedNgrams
    ) -> pa.Table:
        ids, bounds = metadata
        word_to_row = lengths_to_row_indices(np.diff(bounds))
        in_doc_counts = occurrences(
            sequence_hashes([repeats.names, word_to_row[repeats.marks].view(np.uint64)])
        )
        positions = np.sort(
            repeats.marks[
                (repeats.counts > in_doc_counts) | (repeats.counts == MAX_COUNT)
            ]
        )
        rows = word_to_row[positions]
        starts = (
            np.maximum(positions - ngrams_per_window + 1, bounds[rows]) - bounds[rows]
        )
        ends = np.minimum(positions + window, bounds[rows + 1]) - bounds[rows]
        is_span_start = run_start_mask(rows) | (starts > np.roll(ends, 1))
        doc_offsets = run_offsets(rows[is_span_start])
        starts = to_list_array(starts[is_span_start], doc_offsets)
        ends = to_list_array(ends[np.roll(is_span_start, -1)], doc_offsets)
        return pa.table(
            {
                "doc_id": ids[rows[is_span_start][doc_offsets[:-1]]],
                "starts": starts,
                "ends": ends,
            }
        )

    def read_spans(block: pa.RecordBatch) -> pa.RecordBatch:
        words = TokenizedTexts(block["text"])
        rows = lengths_to_row_indices(block["starts"].value_lengths().to_numpy())
        starts, ends = (block[name].flatten().to_numpy() for name in ("starts", "ends"))
        spans = map(words.span, words.bounds[rows] + starts, words.bounds[rows] + ends)
        texts = [b" ".join(span.split()) for span in spans]
        span_batch = _build_span_batch(block["doc_id"].take(rows), starts, ends, texts)
        return span_batch.append_column("text", pa.array(texts, pa.string()))

    schema = "doc_id long, starts array<long>, ends array<long>"
    span_ranges = store(
        map_with_repeated_ngrams(
            corpus.texts,
            extract_minimizers,
            expand_to_spans,
            schema,
            corpus.n_bytes // (3 * ngrams_per_window),
        )
    )
    affected_df, _ = split_by_id_bitmap(corpus.texts, span_ranges)
    return map_blocks(
        affected_df.join(span_ranges, "doc_id"), read_spans, f"{_SPAN}, text string"
    )


def _split_into_nonbranching_paths(spans: DataFrame, window: int) -> DataFrame:
    """Split the spans at the graph's junctions. Adjacent paths overlap by the junction's words."""
    spans = spans.select("doc_id", "start", "text")
    visits = _extract_node_visits(spans, window)
    branch_flags = visits.groupBy("node").agg(
        (F.min("edges") != F.max("edges")).alias("branches")
    )
    junctions = store(branch_flags.filter("branches").select("node"))
    junction_visits = split_by_id_bitmap(visits, junctions, "node")[0].join(
        junctions, "node", "left_semi"
    )
    split_points = junction_visits.groupBy("doc_id", "start").agg(
        F.collect_list("step").alias("cuts")
    )

    def split_spans(block: pa.RecordBatch) -> pa.RecordBatch:
        words = TokenizedTexts(block["text"])
        word_to_row = lengths_to_row_indices(words.counts)
        is_split_point = np.zeros(len(words.starts), bool)
        base_offsets = np.repeat(
            words.bounds[:-1], block["cuts"].value_lengths().fill_null(0).to_numpy()
        )
        for nodes in (
            block["cuts"].flatten().to_numpy() + base_offsets,
            words.bounds[:-1],
            words.bounds[1:] - window + 1,
        ):
            is_split_point[nodes] = True
        nodes = np.flatnonzero(is_split_point)
        is_same_span = word_to_row[nodes[:-1]] == word_to_row[nodes[1:]]
        starts = nodes[:-1][is_same_span]
        ends = nodes[1:][is_same_span] + window - 1
        rows = word_to_row[starts]
        doc_shift = block["start"].to_numpy()[rows] - words.bounds[rows]
        return _build_span_batch(
            block["doc_id"].take(rows),
            starts + doc_shift,
            ends + doc_shift,
            map(words.span, starts, ends),
        )

    return map_blocks(
        spans.join(split_points, ["doc_id", "start"], "left"), split_spans, _SPAN
    )


def _extract_node_visits(spans: DataFrame, window: int) -> DataFrame:
    """Return each `node` a span visits, with its offset (`step`) and a hash of its incoming and outgoing `edges`."""

    def extract_visits(block: pa.RecordBatch) -> pa.RecordBatch:
        words = TokenizedTexts(block["text"])
        hashes, (positions, counts) = words.hashes(), words.window_starts(window - 1)
        prev_hashes = np.roll(hashes, 1)
        next_hashes = np.roll(hashes, -1)
        prev_hashes[words.bounds[:-1]] = next_hashes[words.bounds[1:] - 1] = 0
        rows = lengths_to_row_indices(counts)
        visits = {
            "node": sequence_hashes(sliding_window_columns(hashes, window - 1))[
                positions
            ].view(np.int64),
            "edges": sequence_hashes(
                [prev_hashes[positions], next_hashes[positions + window - 2]]
            ).view(np.int64),
            "doc_id": block["doc_id"].take(rows),
            "start": block["start"].take(rows),
            "step": positions - words.bounds[rows],
        }
        return pa.record_batch(visits)

    return map_blocks(
        spans,
        extract_visits,
        "node long, edges long, doc_id long, start long, step long",
        BLOCK_BYTES // 4,
    )


def _build_span_batch(
    ids: pa.Array, starts: np.ndarray, ends: np.ndarray, texts: Iterable[bytes]
) -> pa.RecordBatch:
    digests = pa.array(
        [hashlib.blake2b(text, digest_size=16).digest() for text in texts], pa.binary()
    )
    return pa.record_batch(
        {"doc_id": ids, "start": starts, "end": ends, "digest": digests}
    )
