"""Reject documents whose character or word distribution is far from every language in the corpus.

A language profile consists of a character class histogram and a histogram of the most common words. A document's
histograms are compared with the nearest profile by Jensen-Shannon distance, from 0 (identical) to 1 (disjoint).
This catches symbol-heavy text, all-caps text, menus and keyword lists without a separate rule for each.
"""

import functools
import string
import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickpress.llm.arrays import (
    to_list_array,
    occurrences,
    lengths_to_row_indices,
    row_sums,
    mix64,
    sequence_hashes,
    sliding_window_columns,
)
from tickpress.llm.corpus import unique_column_name
from tickpress.llm.words import (
    TokenizedTexts,
    count_words_by,
    apply_text_udf,
    sanitize_utf8,
    to_utf8_bytes,
)

# Character classes: two list their characters explicitly, the rest match a Unicode general category prefix.
EXPLICIT_CHAR_CLASSES = {"space": " \t\n\v\f\r", "symbol": "#*$%&|<>"}
UNICODE_CHAR_CLASSES = {
    "lower": "Ll",
    "upper": ("Lu", "Lt"),
    "uncased": ("L", "M"),
    "digit": "N",
    "stop": "P",
    "other": "",
}
CHAR_CLASSES = [*EXPLICIT_CHAR_CLASSES, *UNICODE_CHAR_CLASSES]

UNDETERMINED_LANG = "und"
REPEAT_WINDOW = 3

_RESULT_TYPES = {
    **dict.fromkeys(
        ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"], "long"
    ),
    **dict.fromkeys(["base_failed", "kept"], "boolean"),
    "nearest_lang": "string",
    **dict.fromkeys(["char_distance", "word_distance"], "double"),
}


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must satisfy to pass the quality filter."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.28
    max_word_distance: float = 0.3
    # Histograms with fewer characters or words than this are unreliable, so their distance check is skipped.
    min_chars_to_compare: int = 100
    min_words_to_compare: int = 50


class LanguageProfile(NamedTuple):
    """A language's distributions over `CHAR_CLASSES` and over its common `words`, standalone punctuation and other words."""

    lang: str
    class_shares: np.ndarray
    words: list[str]
    word_shares: np.ndarray


def fit_language_profiles(
    docs: DataFrame,
    n_common_words: int = 24,
    min_docs: int = 10,
    min_words: int = 50,
    max_languages: int = 500,
) -> list[LanguageProfile]:
    """Fit a profile for each `lang` with at least `min_docs` texts of `min_words` or more. Null `lang` maps to `und`.

    Documents are not sampled. Frequencies are per-document medians, which are robust to junk unless it is the
    majority. Profiles are sent to every task, so only the `max_languages` largest languages are profiled.
    """
    lang = F.coalesce(sanitize_utf8(F.col("lang")), F.lit(UNDETERMINED_LANG))
    texts = docs.select(lang.alias("lang"), sanitize_utf8(F.col("text")).alias("text"))
    class_table = _build_char_class_table()
    lang_counts = (
        texts.groupBy("lang")
        .count()
        .where(F.col("count") >= min_docs)
        .orderBy(F.desc("count"), "lang")
    )
    vocabularies = {row.lang: [] for row in lang_counts.take(max_languages)}
    texts = texts.where(F.col("lang").isin(list(vocabularies)))
    vocabularies |= _get_most_common_words(texts, n_common_words)
    n_features = len(CHAR_CLASSES) + n_common_words + 1

    def compute_features(batch: pa.Array, langs: pa.Array) -> pa.Array:
        words = TokenizedTexts(batch, fold=True)
        freqs = np.zeros((len(batch), n_features))
        freqs[:, : len(CHAR_CLASSES)] = _normalize_counts(
            _count_char_classes(batch, class_table)
        )
        lang_codes = langs.to_numpy(zero_copy_only=False)
        distinct_langs = list(set(lang_codes))
        for lang_code, histograms in zip(
            distinct_langs,
            _word_histograms(
                words, [vocabularies[lang_code] for lang_code in distinct_langs]
            ),
        ):
            lang_mask = lang_codes == lang_code
            freqs[
                lang_mask,
                len(CHAR_CLASSES) : len(CHAR_CLASSES)
                + len(vocabularies[lang_code])
                + 1,
            ] = histograms[lang_mask, :-1]
        # Round to three decimals so an exact median needs at most 1,001 counters, regardless of document count.
        rounded_freqs = to_list_array(
            freqs.round(3).ravel(), np.arange(len(batch) + 1) * n_features
        )
        return pa.StructArray.from_arrays(
            [words.counts, rounded_freqs], ["n_words", "shares"]
        )

    features = apply_text_udf(
        compute_features,
        "n_words long, shares array<double>",
        F.col("text"),
        F.col("lang"),
    )
    doc_features = texts.select("lang", features.alias("own")).where(
        F.col("own.n_words") >= max(min_words, 1)
    )
    medians = F.array(
        *(F.median(F.col("own.shares")[i]) for i in range(n_features))
    ).alias("medians")
    lang_stats = (
        doc_features.groupBy("lang")
        .agg(medians, F.count("*").alias("docs"))
        .where(F.col("docs") >= min_docs)
    )

    def build_profile(lang_code: str, freqs: list[float]) -> LanguageProfile:
        class_freqs = freqs[: len(CHAR_CLASSES)]
        common_freqs = freqs[len(CHAR_CLASSES) :][: len(vocabularies[lang_code]) + 1]
        word_freqs = np.array([*common_freqs, max(1 - sum(common_freqs), 0)])
        return LanguageProfile(
            lang_code,
            _normalize_counts(np.array(class_freqs)),
            vocabularies[lang_code],
            _normalize_counts(word_freqs),
        )

    return [
        build_profile(row.lang, row.medians) for row in sorted(lang_stats.collect())
    ]


def apply_quality_rules(
    docs: DataFrame,
    profiles: list[LanguageProfile],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add quality metrics and the pass/fail flag `kept` to each row, without a shuffle.

    - `n_words`, `word_chars` (code points in words) and `n_symbols`.
    - `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words covered by a trigram that occurs more than once in the text.
    - `base_failed`: too few words or too many repeated words. A null or empty text fails, with counts of 0.
    - `nearest_lang` (ties broken by name), and the `char_distance` and `word_distance` from it.

    A distance is null, and never causes rejection, if the text is too short for it or there is no profile.
    The word check is also skipped if the row's own `lang` has no profile. Thresholds are relaxed for short texts
    to allow for sampling noise. Rows are evaluated independently, so duplicates are preserved and ids are not
    used. Other columns are preserved, unless overwritten by an output column of the same name.
    """
    class_table = _build_char_class_table()
    temp_col = unique_column_name(docs, "measures")

    def evaluate_batch(texts: pa.Array, langs: pa.Array) -> pa.Array:
        words = TokenizedTexts(texts)
        class_counts = _count_char_classes(texts, class_table)
        n_repeated = _count_repeated_words(words)
        base_failed = (words.counts < thresholds.min_words) | (
            100 * n_repeated > thresholds.max_repeat_percent * words.counts
        )
        nearest_lang, char_distance, word_distance, is_outlier = (
            _compute_profile_divergence(
                texts, langs, class_counts, profiles, thresholds
            )
        )
        columns = [
            words.counts,
            class_counts.sum(axis=1) - class_counts[:, CHAR_CLASSES.index("space")],
            class_counts[:, CHAR_CLASSES.index("symbol")],
            np.array(
                [_count_duplicate_lines(text) for text in to_utf8_bytes(texts)],
                np.int64,
            ),
            n_repeated,
            base_failed,
            ~base_failed & ~is_outlier,
            nearest_lang,
            pa.array(char_distance, from_pandas=True),
            pa.array(word_distance, from_pandas=True),
        ]
        return pa.StructArray.from_arrays(columns, list(_RESULT_TYPES))

    schema = ", ".join(f"{name} {dtype}" for name, dtype in _RESULT_TYPES.items())
    evaluated_docs = docs.withColumn(
        temp_col,
        apply_text_udf(
            evaluate_batch, schema, F.col("text"), sanitize_utf8(F.col("lang"))
        ),
    )
    return evaluated_docs.withColumns(
        {name: F.col(temp_col)[name] for name in _RESULT_TYPES}
    ).drop(temp_col)


def jensen_shannon_distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Compute the base-2 Jensen-Shannon distance between distributions along the last axis."""

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)

    return np.sqrt(np.clip(entropy((p + q) / 2) - (entropy(p) + entropy(q)) / 2, 0, 1))


def _compute_profile_divergence(
    texts: pa.Array,
    langs: pa.Array,
    class_counts: np.ndarray,
    profiles: list[LanguageProfile],
    thresholds: QualityThresholds,
):
    """Return each text's nearest language, its character and word distances (NaN if skipped), and an outlier flag."""
    if not profiles:
        nan_distances = np.full(len(texts), np.nan)
        return (
            pa.nulls(len(texts), pa.string()),
            nan_distances,
            nan_distances,
            np.zeros(len(texts), bool),
        )
    words = TokenizedTexts(texts, fold=True)
    profile_langs = pa.array([profile.lang for profile in profiles])
    char_distances = np.array(
        [
            jensen_shannon_distance(
                _normalize_counts(class_counts), profile.class_shares
            )
            for profile in profiles
        ]
    )
    histograms = _word_histograms(words, [profile.words for profile in profiles])
    word_distances = np.array(
        [
            jensen_shannon_distance(histogram, profile.word_shares)
            for histogram, profile in zip(histograms, profiles)
        ]
    )
    # The profile of unlabeled texts may mix several languages, so exclude it as a match for labeled texts.
    is_excluded = np.outer(
        [profile.lang == UNDETERMINED_LANG for profile in profiles],
        np.asarray(langs.is_valid()),
    )
    nearest_idx = np.where(is_excluded, np.inf, char_distances + word_distances).argmin(
        axis=0
    )
    row_indices = np.arange(len(texts))
    n_chars = class_counts.sum(axis=1)
    has_profile = pc.is_in(langs.fill_null(UNDETERMINED_LANG), profile_langs).to_numpy(
        zero_copy_only=False
    )
    char_distances = np.where(
        n_chars >= thresholds.min_chars_to_compare,
        char_distances[nearest_idx, row_indices],
        np.nan,
    )
    word_distances = np.where(
        has_profile & (words.counts >= thresholds.min_words_to_compare),
        word_distances[nearest_idx, row_indices],
        np.nan,
    )

    def exceeds_threshold(distance: np.ndarray, threshold: float, n_bins) -> np.ndarray:
        """Check the threshold, allowing for sampling noise of about n_bins / (8 n ln 2) bits in a sample of n words."""
        return distance**2 > threshold**2 + n_bins / (
            8 * np.log(2) * np.maximum(words.counts, 1)
        )

    n_word_bins = np.array([len(profile.words) for profile in profiles])[nearest_idx]
    is_char_outlier = exceeds_threshold(
        char_distances, thresholds.max_char_distance, len(CHAR_CLASSES)
    )
    is_outlier = is_char_outlier | exceeds_threshold(
        word_distances, thresholds.max_word_distance, n_word_bins
    )
    return (
        profile_langs.take(
            pa.array(
                nearest_idx, mask=np.isnan(char_distances) & np.isnan(word_distances)
            )
        ),
        char_distances,
        word_distances,
        is_outlier,
    )


def _get_most_common_words(texts: DataFrame, top_k: int) -> dict[str, list[str]]:
    word_counts = (
        count_words_by(texts, "lang")
        .groupBy("lang", "word")
        .agg(F.sum("uses").alias("uses"))
    )
    word_counts = word_counts.where(~F.col("word").isin(list(string.punctuation)))
    rank = (
        F.row_number()
        .over(Window.partitionBy("lang").orderBy(F.desc("uses"), "word"))
        .alias("rank")
    )
    vocabularies = {}
    for lang, _, word in sorted(
        word_counts.select("lang", rank, "word").where(F.col("rank") <= top_k).collect()
    ):
        vocabularies.setdefault(lang, []).append(word)
    return vocabularies


def _word_histograms(
    words: TokenizedTexts, vocabularies: list[list[str]]
) -> Iterator[np.ndarray]:
    """For each vocabulary, yield every text's distribution over its words, standalone punctuation and other words."""
    hashed_vocabularies = [
        pa.array(TokenizedTexts(pa.array(vocabulary, pa.string())).hashes())
        for vocabulary in vocabularies
    ]
    hashes = words.hashes()
    is_common = pc.is_in(hashes, pa.concat_arrays(hashed_vocabularies)).to_numpy(
        zero_copy_only=False
    )
    hashes = hashes[is_common]
    row_indices = lengths_to_row_indices(words.counts)[is_common]
    is_single_byte = words.ends - words.starts == 1
    is_punctuation = np.isin(
        np.frombuffer(words.data, np.uint8)[words.starts],
        list(string.punctuation.encode()),
    )
    for vocabulary in hashed_vocabularies:
        n_bins = len(vocabulary) + 2
        bin_indices = pc.index_in(hashes, vocabulary).fill_null(n_bins - 1).to_numpy()
        counts = np.bincount(
            row_indices * n_bins + bin_indices, minlength=len(words.counts) * n_bins
        ).reshape(-1, n_bins)
        counts[:, -2] = row_sums(is_single_byte & is_punctuation, words.bounds)
        counts[:, -1] = words.counts - counts[:, :-1].sum(axis=1)
        yield _normalize_counts(counts)


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    totals = counts.sum(axis=-1, keepdims=True)
    return counts / np.where(totals > 0, totals, 1)


@functools.cache
def _build_char_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class index."""

    @functools.cache
    def get_class_index(category: str) -> int:
        return next(
            CHAR_CLASSES.index(name)
            for name, prefixes in UNICODE_CHAR_CLASSES.items()
            if category.startswith(prefixes)
        )

    class_table = np.array(
        [
            get_class_index(unicodedata.category(chr(code_point)))
            for code_point in range(sys.maxunicode + 1)
        ],
        np.uint8,
    )
    for name, chars in EXPLICIT_CHAR_CLASSES.items():
        class_table[[ord(char) for char in chars]] = CHAR_CLASSES.index(name)
    return class_table


def _count_char_classes(texts: pa.Array, class_table: np.ndarray) -> np.ndarray:
    code_point_arrays = (
        np.frombuffer(text.encode("utf-32-le"), "<u4")
        for text in texts.fill_null("").to_pylist()
    )
    counts = [
        np.bincount(class_table.take(code_points), minlength=len(CHAR_CLASSES))
        for code_points in code_point_arrays
    ]
    return np.array(counts, np.int64).reshape(-1, len(CHAR_CLASSES))


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    starts, counts = words.window_starts(REPEAT_WINDOW)
    salts = np.repeat(mix64(np.arange(len(counts), dtype=np.uint64)), counts)
    repeat_starts = starts[
        occurrences(
            sequence_hashes(sliding_window_columns(words.hashes(), REPEAT_WINDOW))[
                starts
            ]
            + salts
        )
        > 1
    ]
    is_repeated = np.zeros(len(words.starts), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeat_starts + offset] = True
    return row_sums(is_repeated, words.bounds)
