"""Detect a text's language by finding which language's dictionary compresses it best."""

import string
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickpress.llm.corpus import unique_column_name
from tickpress.llm.words import apply_text_udf, sanitize_utf8
from tickpress.operators.shaping import collect_if_small

UNDETERMINED_LANG = "und"
# Every task holds all dictionaries, so their total size is checked against this limit before training.
MAX_MODEL_BYTES = 256 << 20
# Long texts are compressed in segments of this size so that their own history does not outweigh the dictionary.
SEGMENT_BYTES = 16 << 10

_RESULT_TYPES = {
    "best_lang": "string",
    "margin": "double",
    "confidence": "double",
    "detected_lang": "string",
}
_WHITESPACE_TO_SPACE = bytes.maketrans(
    string.whitespace.encode(), b" " * len(string.whitespace)
)
_LANGUAGE_NEUTRAL_BYTES = (string.digits + string.punctuation).encode()
# Without compressible padding, Zstandard stores very short texts raw, giving the same size for every language.
_PADDING = b" " * 16


def train_dictionaries(
    labelled_df: DataFrame, samples: int = 256, sample_bytes: int = 256
) -> dict[str, bytes]:
    """Build a raw-content dictionary per non-null `lang`, using `sample_bytes` from each of up to `samples` texts.

    Texts are hashed into `samples` buckets, and the smallest hash in each bucket is selected. The sample is thus
    independent of ids and row order, and duplicate texts count once. Texts without letters are excluded.
    """
    texts = labelled_df.select(
        F.col("lang").cast("string"), sanitize_utf8(F.col("text")).alias("text")
    )
    texts = texts.filter(F.col("lang").isNotNull())
    if (
        collect_if_small(
            texts.select("lang").distinct(), MAX_MODEL_BYTES // (samples * sample_bytes)
        )
        is None
    ):
        raise ValueError(
            "Too many languages for dictionaries of this size; lower samples or sample_bytes."
        )
    # Sample from the middle of each text, which is less likely to be boilerplate than the start.
    excerpt_start = F.greatest((F.length("text") - sample_bytes) / 2, F.lit(1)).cast(
        "int"
    )
    excerpts = texts.filter(F.col("text").rlike(r"\p{L}")).select(
        "lang",
        F.xxhash64("text").alias("lot"),
        F.substr("text", excerpt_start, F.lit(sample_bytes)).alias("excerpt"),
    )
    sampled_excerpts = excerpts.groupBy("lang", F.pmod("lot", F.lit(samples))).agg(
        F.min_by("excerpt", "lot")
    )
    excerpts_by_lang = {}
    for lang, _, excerpt in sorted(sampled_excerpts.collect()):
        excerpts_by_lang.setdefault(lang, []).append(
            _normalize_text(excerpt)[:sample_bytes]
        )
    return {lang: b" ".join(parts) for lang, parts in excerpts_by_lang.items()}


def detect_language(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = 0.25,
    level: int = 7,
) -> DataFrame:
    """Compress each full text with every dictionary at the given Zstandard `level`, and add these columns:

    - `best_lang`: the language with the smallest compressed size, with ties broken by name.
    - `margin`: the bytes saved over the runner-up, divided by the square root of its size, since noise grows
      at that rate. A single language is compared against compression without a dictionary.
    - `confidence`: the margin scaled to the range 0 to 1.
    - `detected_lang`: the best language, or `und` if the margin is below `min_margin`.

    Null texts, texts without letters, and all texts if `dictionaries` is empty get `und` labels and zero scores.
    Only `text` is read and nothing is shuffled, so duplicate rows are preserved. Other columns are kept,
    unless an output column of the same name overwrites them.
    """
    languages = sorted(dictionaries)
    result_col = unique_column_name(docs, "language")
    broadcast_dicts = docs.sparkSession.sparkContext.broadcast(
        [dictionaries[lang] for lang in languages]
    )

    def build_compressor(content: bytes) -> zstandard.ZstdCompressor:
        dictionary = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        # Use a small minimum match length, since syllables and short words distinguish languages.
        options = zstandard.ZstdCompressionParameters.from_level(
            level, dict_size=len(content), min_match=4
        )
        dictionary.precompute_compress(compression_params=options)
        return zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=options
        )

    def classify(texts: pa.Array) -> pa.Array:
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        best_index = np.full(len(texts), len(languages))
        margin = np.zeros(len(texts))
        if languages:
            inputs = [
                _PADDING + _normalize_text(text) + _PADDING
                for text in texts.filter(has_letter).to_pylist()
            ]
            compressors = map(
                build_compressor,
                (
                    broadcast_dicts.value
                    if len(languages) > 1
                    else [*broadcast_dicts.value, _PADDING]
                ),
            )
            sizes = np.array(
                [
                    [_compressed_size(compressor, data) for data in inputs]
                    for compressor in compressors
                ]
            )
            runner_up_size = np.sort(sizes, axis=0)[1]
            best_index[has_letter] = sizes[: len(languages)].argmin(axis=0)
            margin[has_letter] = (
                runner_up_size - sizes[: len(languages)].min(axis=0)
            ) / np.sqrt(runner_up_size)
        labels = pa.array([*languages, UNDETERMINED_LANG])
        detected = labels.take(
            np.where(margin >= min_margin, best_index, len(languages))
        )
        return pa.StructArray.from_arrays(
            [labels.take(best_index), margin, 1 - np.exp(-margin), detected],
            list(_RESULT_TYPES),
        )

    schema = ", ".join(f"{name} {dtype}" for name, dtype in _RESULT_TYPES.items())
    classified = docs.withColumn(
        result_col, apply_text_udf(classify, schema, F.col("text"))
    )
    return classified.withColumns(
        {name: F.col(result_col)[name] for name in _RESULT_TYPES}
    ).drop(result_col)


def _compressed_size(compressor: zstandard.ZstdCompressor, data: bytes) -> int:
    segments = (
        data[start : start + SEGMENT_BYTES]
        for start in range(0, len(data), SEGMENT_BYTES)
    )
    return sum(len(compressor.compress(segment)) for segment in segments)


def _normalize_text(text: str) -> bytes:
    """Lowercase the text, map whitespace to spaces, and remove language-neutral ASCII digits and punctuation."""
    return (
        text.lower().encode().translate(_WHITESPACE_TO_SPACE, _LANGUAGE_NEUTRAL_BYTES)
    )
