"""Score documents with a unigram subword model, marginalized over all segmentations (Kudo, 2018).

The model generates a text as independent pieces followed by an end-of-sequence (EOS) token. Pieces never
cross word boundaries, so a text's lattice factorizes into per-word lattices. The forward algorithm therefore
runs once per distinct word in the corpus, and a document's log probability is a sum over its words.
"""

import math
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickpress.llm.corpus import build_corpus, store
from tickpress.llm.lattice import Lattice, Trie
from tickpress.llm.weights import sum_weights
from tickpress.llm.words import (
    TokenizedTexts,
    count_words_by,
    map_blocks,
    sanitize_utf8,
)

# Strength of the prior (the vocabulary's own scores) relative to the training data, as a piece pseudo-count.
PRIOR_PIECES = 1000
# Initial EOS probability, before fitting to the training data.
END_PROBABILITY = 1e-3

_LATTICE_BYTES = 1 << 17


class PieceModel(NamedTuple):
    """Subword pieces as bytes, with their natural log probabilities. The last entry of `log_probs` is for EOS."""

    pieces: list[bytes]
    log_probs: np.ndarray


def build_piece_model(scores: dict[bytes, float]) -> PieceModel:
    """Build a model from per-piece log weights. A leading space in a piece marks the start of a word.

    Missing single bytes are added with the lowest weight (byte fallback), so every text has a nonzero probability.
    Pieces with a non-leading space cannot occur in a word and are dropped.
    """
    scores = {
        piece: score
        for piece, score in scores.items()
        if piece and b" " not in piece[1:]
    }
    scores = (
        dict.fromkeys(
            (bytes([byte]) for byte in range(256)), min(scores.values(), default=0.0)
        )
        | scores
    )
    log_weights = np.array(list(scores.values()))
    log_probs = (
        log_weights - np.logaddexp.reduce(log_weights) + math.log1p(-END_PROBABILITY)
    )
    return PieceModel(list(scores), np.append(log_probs, math.log(END_PROBABILITY)))


def read_piece_model(path: str | Path) -> PieceModel:
    """Load a piece model from a SentencePiece model file.

    Unigram vocabulary scores are log probabilities. BPE vocabulary scores are integers that only rank the
    pieces, so they are converted to probabilities using Zipf's law.
    """
    processor = sentencepiece.SentencePieceProcessor(model_file=str(path))
    special_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_byte,
        processor.is_unused,
    )
    ids = [
        piece_id
        for piece_id in range(len(processor))
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = np.array([processor.get_score(piece_id) for piece_id in ids])
    if (scores == scores.round()).all():
        scores = -np.log(np.argsort(np.argsort(-scores, kind="stable")) + 1)
    return build_piece_model(
        dict(
            zip(
                (
                    processor.id_to_piece(piece_id).replace("▁", " ").encode()
                    for piece_id in ids
                ),
                scores,
            )
        )
    )


def score_documents(
    docs: DataFrame, model: PieceModel, is_training: Column, refits: int = 2
) -> DataFrame:
    """Compute each document's log10 probability under the piece model and under a word-level unigram baseline.

    A document's tokens are its words, with A to Z lowercased, plus EOS; a null or empty text is just EOS.
    The piece vocabulary is fixed. Its probabilities are fitted to the rows matching `is_training` with `refits`
    iterations of expectation-maximization.

    Returns `doc_id`, `held_out` (not a training row), `n_tokens`, `n_known` (tokens seen in the training rows),
    `train_tokens`, `base_score` (training counts with add-0.5 smoothing), `score` (fitted piece model) and
    `vocabulary_score` (original piece model). Identical texts get identical scores. Other columns are dropped,
    and null and duplicate ids are handled by `build_corpus`.
    """
    corpus = build_corpus(
        docs.select(
            "doc_id", "text", F.coalesce(is_training, F.lit(False)).alias("trains")
        )
    )
    partial_counts = count_words_by(
        corpus.rows.withColumn("text", sanitize_utf8(F.col("text"))), "trains"
    )
    train_count = F.sum(F.when(F.col("trains"), F.col("uses")).otherwise(0)).alias(
        "trained"
    )
    word_counts = store(
        partial_counts.groupBy(F.col("word").alias("text")).agg(
            F.sum("uses").alias("uses"), train_count
        )
    )
    training_words = word_counts.filter("trained > 0")
    n_eos = corpus.rows.filter("trains").count()
    n_distinct, n_words = training_words.agg(F.count("*"), F.sum("trained")).first()
    n_tokens = (n_words or 0) + n_eos
    n_distinct = n_distinct + (n_eos > 0)
    log_total = math.log10(n_tokens + 0.5 * (n_distinct + 1))

    trie = Trie(model.pieces)
    log_probs = model.log_probs
    for _ in range(refits):
        piece_counts = _compute_expected_counts(
            training_words, trie, log_probs
        ) + PRIOR_PIECES * np.exp(model.log_probs)
        piece_counts[-1] += n_eos
        log_probs = np.log(piece_counts / piece_counts.sum())

    models = {"score": log_probs, "vocabulary_score": model.log_probs}

    def score_words(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts = batch["trained"].to_numpy()
        lattice = Lattice(batch["text"], trie)
        columns = {
            "key": TokenizedTexts(batch["text"]).hashes().view(np.int64),
            "uses": batch["uses"],
            "known": (counts > 0).astype(float),
            "base": np.log10(counts + 0.5) - log_total,
            **{
                name: lattice.log_marginals(scores) / math.log(10)
                for name, scores in models.items()
            },
        }
        return pa.record_batch(columns)

    def extract_word_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        tokenized = TokenizedTexts(texts, fold=True)
        return tokenized.hashes(), tokenized.counts, tokenized.counts + 1

    schema = "key long, uses long, known double, base double, score double, vocabulary_score double"
    word_scores = store(map_blocks(word_counts, score_words, schema, _LATTICE_BYTES))
    doc_scores = sum_weights(
        corpus, extract_word_keys, word_scores, ["known", "base", *models]
    )
    return doc_scores.join(corpus.rows.select("doc_id", "trains"), "doc_id").select(
        "doc_id",
        (~F.col("trains")).alias("held_out"),
        "n_tokens",
        (F.col("known").cast("long") + int(n_eos > 0)).alias("n_known"),
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        (F.col("base") + (math.log10(n_eos + 0.5) - log_total)).alias("base_score"),
        *(
            (F.col(name) + float(scores[-1]) / math.log(10)).alias(name)
            for name, scores in models.items()
        ),
    )


def _compute_expected_counts(
    training_words: DataFrame, trie: Trie, log_probs: np.ndarray
) -> np.ndarray:
    """Compute the expected count of each piece over the training words (the E-step)."""

    def compute_batch_counts(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts = Lattice(batch["text"], trie).expected_uses(
            log_probs, batch["trained"].to_numpy()
        )
        return pa.record_batch(
            {"piece": np.flatnonzero(counts), "uses": counts[counts != 0]}
        )

    partial_counts = map_blocks(
        training_words.select("text", "trained"),
        compute_batch_counts,
        "piece long, uses double",
        _LATTICE_BYTES,
    )
    totals = partial_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    return np.bincount(
        totals["piece"].to_numpy(), totals["uses"].to_numpy(), len(log_probs)
    )
