"""Vectorized word tokenization within a task, a few megabytes of text at a time."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpress.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    run_offsets,
    mix64,
)

# Texts are processed in blocks of about this size to bound task memory. A text is never split across blocks.
BLOCK_BYTES = 2 << 20

# Per-row overhead added to the text size, so that row indices within a block fit in 16 bits.
_ROW_BYTES = BLOCK_BYTES >> 15
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class TokenizedTexts:
    """Words of a batch of texts, stored as offsets into one buffer. Nulls have no words. `fold` lowercases ASCII."""

    def __init__(self, texts: pa.Array, fold: bool = False):
        encoded = to_utf8_bytes(texts)
        # Pad the buffer so that an eight-byte read from the last byte of the last word stays in bounds.
        data = b" ".join([b"", *encoded, b" " * 8])
        self.data = data.lower() if fold else data
        byte_values = np.frombuffer(self.data, np.uint8)
        is_whitespace = (byte_values == 0x20) | (byte_values >= 0x09) & (
            byte_values <= 0x0D
        )
        boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.text_starts = lengths_to_offsets([len(text) + 1 for text in encoded]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, vectorized across words eight bytes at a time."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        long_words = np.flatnonzero(lengths > 8)
        for offset in (8, 16, 24):
            remaining = lengths[long_words] - offset
            next_chunk = (
                uint64_view[self.starts[long_words] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[long_words] = mix64(hashes[long_words] ^ next_chunk)
            long_words = long_words[remaining > 8]
        hashes[long_words] = np.array(
            [
                xxhash.xxh3_64_intdigest(self.span(word, word + 1))
                for word in long_words
            ],
            np.uint64,
        )
        return mix64(hashes + lengths.view(np.uint64))

    def window_starts(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of every `width`-word window within a text, and the window count per text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), counts

    def span(self, start: int, end: int) -> bytes:
        """Return the bytes of words [`start`, `end`), including the whitespace between them."""
        return self.data[self.starts[start] : self.ends[end - 1]]


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    return texts.fill_null("").cast(pa.large_binary()).to_pylist()


def block_slices(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> list[slice]:
    """Return consecutive slices of `texts` of about `block_bytes` each."""
    offsets = lengths_to_offsets(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES
    )
    # Merge a small remainder into the previous block.
    last_block = max(round(offsets[-1] / block_bytes) - 1, 0)
    boundaries = run_offsets(
        np.minimum(offsets[:-1] // block_bytes, last_block)
    ).tolist()
    return [slice(start, end) for start, end in zip(boundaries, boundaries[1:])]


def blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches, which Spark sizes by row count, into blocks by the byte size of their `text`."""
    for batch in batches:
        for block_slice in block_slices(batch["text"], block_bytes):
            yield batch[block_slice]
    # The Python worker is reused, and Arrow's allocator would otherwise retain this task's peak memory.
    pa.default_memory_pool().release_unused()


def configure_arrow_batch_size() -> None:
    """Limit Arrow batches to a few blocks instead of 64 MB, unless the session already sets a limit.

    The JVM and Python both retain buffers as large as their largest batch. Plans are evaluated lazily, so
    the setting has to remain in place afterwards.
    """
    conf = SparkSession.active().conf
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if conf.get(key, None) is None:
        conf.set(key, 2 * BLOCK_BYTES)


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply `func` to each block of rows in `df`, which must have a `text` column."""
    configure_arrow_batch_size()
    return df.mapInArrow(
        lambda batches: map(func, blocks(batches, block_bytes)), schema
    )


def apply_text_udf(
    func: Callable[..., pa.Array], data_type: str, text: Column, *other_cols: Column
) -> Column:
    """Apply `func` as an Arrow UDF to blocks of `text` and the corresponding rows of `other_cols`."""

    def apply_in_blocks(*columns: pa.Array) -> pa.Array:
        slices = block_slices(columns[0]) or [slice(0, 0)]
        return pa.concat_arrays(
            [
                func(*(column[block_slice] for column in columns))
                for block_slice in slices
            ]
        )

    configure_arrow_batch_size()
    # Mark the UDF nondeterministic so Catalyst does not duplicate the call into every filter on its result.
    return F.arrow_udf(apply_in_blocks, data_type).asNondeterministic()(
        sanitize_utf8(text), *other_cols
    )


def sanitize_utf8(text: Column) -> Column:
    """Cast to string and replace invalid UTF-8 with U+FFFD so that Python can decode it."""
    return F.make_valid_utf8(text.cast("string"))


def word_count(text: Column) -> Column:
    """Return the number of words, or 0 for null."""
    return apply_text_udf(
        lambda texts: pa.array(TokenizedTexts(texts).counts), "long", text
    )


def word_frequencies(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Return the distinct ASCII-lowercased words in `texts` and their counts."""
    value_counts = pc.value_counts(
        pc.ascii_split_whitespace(pc.ascii_lower(texts)).flatten()
    )
    words, counts = value_counts.filter(
        pc.not_equal(value_counts.field("values"), "")
    ).flatten()
    return words, counts


def count_words_by(df: DataFrame, label_col: str) -> DataFrame:
    """Return partial counts (`uses`) of each lowercased `word` per value of `label_col`, which must not be null."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, 2 * BLOCK_BYTES):
            for label in block[label_col].unique():
                words, counts = word_frequencies(
                    block["text"].filter(pc.equal(block[label_col], label))
                )
                yield pa.record_batch(
                    {
                        label_col: pa.repeat(label, len(words)),
                        "word": words,
                        "uses": counts,
                    }
                )

    configure_arrow_batch_size()
    return df.select(label_col, "text").mapInArrow(
        count_words, f"{label_col} {dict(df.dtypes)[label_col]}, word string, uses long"
    )


def excerpt(text: Column, spans: Column, keep: bool) -> Column:
    """Keep or remove the words in `spans`, an array of possibly overlapping (`start`, `end`) word offsets.

    Returns a struct of the new `text`, the original `n_words` and `n_kept`. A text with no words removed
    is unchanged. Otherwise each remaining word except the last keeps its trailing whitespace.
    """

    def filter_words(texts: pa.Array, spans: pa.Array) -> pa.Array:
        words = TokenizedTexts(texts)
        flat_spans = spans.flatten()
        base_offsets = np.repeat(
            words.bounds[:-1], spans.value_lengths().fill_null(0).to_numpy()
        )
        start_counts, end_counts = (
            np.bincount(
                flat_spans.field(name).to_numpy() + base_offsets,
                minlength=len(words.starts) + 1,
            )
            for name in ("start", "end")
        )
        keep_mask = (np.cumsum(start_counts - end_counts)[:-1] > 0) == keep
        n_kept = row_sums(keep_mask, words.bounds)
        results = texts.cast(pa.large_binary()).to_pylist()
        for row in np.flatnonzero(n_kept < words.counts):
            row_start, row_end = words.bounds[row : row + 2]
            runs = (
                np.flatnonzero(
                    np.diff(keep_mask[row_start:row_end], prepend=False, append=False)
                ).reshape(-1, 2)
                + row_start
            )
            parts = [
                words.data[words.starts[start] : words.starts[stop]]
                for start, stop in runs[:-1]
            ]
            results[row] = b"".join(
                parts + [words.span(start, stop) for start, stop in runs[-1:]]
            )
        columns = [pa.array(results, texts.type), words.counts, n_kept]
        return pa.StructArray.from_arrays(columns, ["text", "n_words", "n_kept"])

    return apply_text_udf(
        filter_words, "text string, n_words long, n_kept long", text, spans
    )
