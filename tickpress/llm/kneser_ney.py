"""An interpolated modified Kneser-Ney word model (Chen and Goodman, 1998), trained and applied with joins.

The model is stored in additive form. A token starts at the unknown-word probability. Each of its contexts
present in the model multiplies that by the context's back-off weight, and each n-gram in the model that ends in
the token multiplies it by the n-gram's gain over backing off. A document's log probability is therefore a
plain sum over its n-grams, and the model's shards can be evaluated independently.
"""

import functools
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickpress.llm.arrays import lengths_to_offsets, concat_ranges, sequence_hashes
from tickpress.llm.corpus import Corpus, store
from tickpress.llm.weights import sum_weights
from tickpress.llm.words import TokenizedTexts, map_blocks, sanitize_utf8

# Sentinel hashes for the start-of-text and end-of-text tokens.
_START = 0x5DEECE66D1234567
_END = 0x2545F4914F6CDD1D


class NgramModel(NamedTuple):
    """The log10 `weight` and frequency (`uses`) per n-gram `key`, and the log10 unknown-word probability."""

    order: int
    weights: DataFrame
    unknown: float


def estimate_discounts(n1: int, n2: int, n3: int, n4: int) -> list[float]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the numbers of n-grams with counts of 1 to 4.

    Falls back to 0.5, 1.0 and 1.5 if sparse data makes an estimate undefined or non-positive.
    """
    if n1 and n2 and n3:
        y = n1 / (n1 + 2 * n2)
        estimates = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
        if min(estimates) > 0:
            return estimates
    return [0.5, 1.0, 1.5]


def train_ngram_model(texts: DataFrame, order: int = 3) -> NgramModel:
    """Train a model on the `text` column. Case and punctuation are preserved, and unknown words share one token."""
    if order < 1:
        raise ValueError("The order is at least 1.")
    # w0 is the predicted word, w1 the one before it, and so on.
    word_cols = [f"w{distance}" for distance in range(order)]

    def extract_ngrams(block: pa.RecordBatch) -> pa.RecordBatch:
        columns, _ = _build_ngram_contexts(block["text"], order)
        return pa.record_batch(
            [column[columns[0] != _START].view(np.int64) for column in columns],
            word_cols,
        )

    schema = ", ".join(f"{name} long" for name in word_cols)
    ngrams = map_blocks(
        texts.select(sanitize_utf8(F.col("text")).alias("text")), extract_ngrams, schema
    )
    counts = [
        store(
            ngrams.groupBy(*word_cols).agg(
                F.count("*").alias("count"), F.count("*").alias("uses")
            )
        )
    ]
    for length in range(order - 1, 0, -1):
        # Lower orders use continuation counts: the number of distinct words that precede the n-gram.
        continuation_counts = (
            counts[0]
            .groupBy(*word_cols[:length])
            .agg(F.count("*").alias("count"), F.sum("uses").alias("uses"))
        )
        counts.insert(0, store(continuation_counts))

    probs, unknown_prob = _estimate_unigrams(_with_discount(counts[0]))
    entries = [
        _to_ngram_entries(probs, word_cols[:1], F.log10(F.col("p") / unknown_prob))
    ]
    for length, ngram_counts in enumerate(map(_with_discount, counts[1:]), start=2):
        context_cols = word_cols[1:length]
        backoff = (F.sum("discount") / F.sum("count")).alias("backoff")
        sum_aggs = [F.sum("count").alias("total"), F.sum("uses").alias("uses")]
        contexts = store(ngram_counts.groupBy(*context_cols).agg(backoff, *sum_aggs))
        lower_order_probs = probs.select(
            *word_cols[: length - 1], F.col("p").alias("lower")
        )
        joined = ngram_counts.join(contexts.drop("uses"), context_cols).join(
            lower_order_probs, word_cols[: length - 1]
        )
        backoff_prob = F.col("backoff") * F.col("lower")
        p = (F.col("count") - F.col("discount")) / F.col("total") + backoff_prob
        probs = store(
            joined.select(
                *word_cols[:length],
                "uses",
                p.alias("p"),
                F.log10(p / backoff_prob).alias("gain"),
            )
        )
        entries += [
            _to_ngram_entries(probs, word_cols[:length], F.col("gain")),
            _to_ngram_entries(contexts, context_cols, F.log10("backoff")),
        ]
    return NgramModel(
        order, store(_merge_ngram_entries(entries)), math.log10(unknown_prob)
    )


def compute_perplexities(corpus: Corpus, model: NgramModel) -> DataFrame:
    """Return `doc_id`, `n_tokens` (the words plus the end token) and `perplexity` for each document."""
    order = model.order

    def extract_ngram_keys(
        texts: pa.Array,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        columns, n_words = _build_ngram_contexts(texts, order)
        keys = np.column_stack(
            [sequence_hashes(columns[: length + 1]) for length in range(order)]
        )
        return keys.ravel(), (n_words + 2) * order, n_words + 1

    weight_sums = sum_weights(
        corpus, extract_ngram_keys, model.weights, ["weight"], mostly_absent=True
    )
    perplexity = F.pow(10.0, -F.col("weight") / F.col("n_tokens") - model.unknown)
    return weight_sums.select("doc_id", "n_tokens", perplexity.alias("perplexity"))


def _build_ngram_contexts(
    texts: pa.Array, order: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the token column (with start and end tokens) and its lags up to `order - 1`, plus per-text word counts."""
    words = TokenizedTexts(texts)
    offsets = lengths_to_offsets(words.counts + 2)
    tokens = np.full(offsets[-1], _START, np.uint64)
    tokens[concat_ranges(offsets[:-1] + 1, words.counts)] = words.hashes()
    tokens[offsets[1:] - 1] = _END
    columns = [tokens]
    for _ in range(order - 1):
        columns.append(np.roll(columns[-1], 1))
        columns[-1][offsets[:-1]] = _START
    return columns, words.counts


def _with_discount(counts: DataFrame) -> DataFrame:
    count = F.col("count")
    d1, d2, d3_plus = estimate_discounts(
        *counts.agg(*(F.count_if(count == k) for k in (1, 2, 3, 4))).first()
    )
    return counts.withColumn(
        "discount", F.when(count == 1, d1).when(count == 2, d2).otherwise(d3_plus)
    )


def _estimate_unigrams(counts: DataFrame) -> tuple[DataFrame, float]:
    """Return unigrams with probability `p`, and the unknown-word probability (its share of the discounted mass)."""
    n_words, total, total_discount = counts.agg(
        F.count("*"), F.sum("count"), F.sum("discount")
    ).first()
    unknown_prob = total_discount / total / (n_words + 1) if n_words else 1.0
    return (
        counts.withColumn(
            "p", (F.col("count") - F.col("discount")) / (total or 1) + unknown_prob
        ),
        unknown_prob,
    )


def _to_ngram_entries(df: DataFrame, word_cols: list[str], weight: Column) -> DataFrame:
    return df.select(F.array(*word_cols).alias("words"), "uses", weight.alias("weight"))


def _merge_ngram_entries(entries: list[DataFrame]) -> DataFrame:
    """Merge entries into one row per word sequence, whether it occurs as an n-gram, a context or both."""

    def hash_ngrams(ngrams: pa.Array) -> pa.Array:
        lengths = ngrams.value_lengths().to_numpy()
        hashes = ngrams.flatten().to_numpy().view(np.uint64)
        starts = lengths_to_offsets(lengths)[:-1]
        keys = np.empty(len(ngrams), np.uint64)
        for length in set(lengths.tolist()):
            keys[lengths == length] = sequence_hashes(
                [hashes[starts[lengths == length] + i] for i in range(length)]
            )
        return pa.array(keys.view(np.int64))

    keyed_entries = functools.reduce(DataFrame.unionByName, entries).withColumn(
        "key", F.arrow_udf(hash_ngrams, "long")("words")
    )
    return keyed_entries.groupBy("key").agg(
        F.max("uses").alias("uses"), F.sum("weight").alias("weight")
    )
