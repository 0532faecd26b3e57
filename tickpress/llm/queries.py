"""Queries that run each operator with its production settings over the full tables in a data directory.

The tables are `documents` (doc_id, text, lang, source), `labels` (doc_id, quality, toxic) and `embeddings`
(vec_id, embedding). For operators that output text or tokens, the query returns their checksums.
"""

import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpress.llm import (
    jaccard,
    language,
    likelihood,
    mixing,
    packing,
    quality_rules,
    search,
    sharding,
    substrings,
)
from tickpress.llm.tokens import get_tokenizer_path

PACKING_TOKENIZER, END_ID = "byte_bpe_50k.json", 2
PIECE_VOCABULARY = "piece_bpe_32k.model"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def rotating_weights(sources: list[mixing.Source]) -> dict[mixing.Source, float]:
    """Assign the weights 1, 2 and 3 to the sources in round-robin order."""
    return dict(zip(sources, itertools.cycle([1.0, 2.0, 3.0])))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a corpus-sized mixture, capped at three epochs."""
    mixture = mixing.mix_sources(read_documents(spark, data_dir), rotating_weights)
    return mixture.usage().select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and pass/fail flag, using language profiles fitted on the corpus."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "lang")
    return quality_rules.apply_quality_rules(
        docs, quality_rules.fit_language_profiles(docs)
    ).drop("text", "lang")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 75% of the corpus. Low-margin predictions are flagged `rejected`."""
    docs = read_documents(spark, data_dir).withColumn("held_out", _assign_fold(4) == 2)
    predictions = language.detect_language(
        docs, language.train_dictionaries(docs.filter("NOT held_out"))
    )
    return predictions.select(
        "doc_id",
        "held_out",
        F.col("best_lang").alias("lang_pred"),
        F.col("confidence").alias("score"),
        (F.col("detected_lang") == language.UNDETERMINED_LANG).alias("rejected"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word spans that occur in an earlier document, and return word counts and a hash of the remaining text."""
    deduplicated_docs = substrings.remove_duplicate_spans(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return deduplicated_docs.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Assign each document a shard and slot, balanced by bytes. Assignments may change if the shard count grows."""
    checksum = F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    docs = read_documents(spark, data_dir).select("doc_id", "text", checksum)
    balance_criterion = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharding.assign_shards(docs, shards).select(
        "doc_id", "size", "text_crc32", balance_criterion, "shard", "slot", grown_shard
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 100th id, find the top 10 other embeddings by inner product, after quantizing to steps of 1/1024."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    vectors = embeddings.select(
        "vec_id", search.quantize(F.col("embedding"), 1024).alias("vector")
    )
    return search.search_top_k(
        vectors.filter(F.col("vec_id") % 100 == 0), vectors, k=10
    )


def lattice_scores(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute each document's log probability over all subword segmentations, training on 80% of the corpus."""
    model = likelihood.read_piece_model(
        get_tokenizer_path(PIECE_VOCABULARY, tokenizer_dir)
    )
    return likelihood.score_documents(
        read_documents(spark, data_dir), model, is_training=_assign_fold(5) != 1
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linking pairs with Jaccard similarity >= 0.75 on 5-word shingles."""
    return jaccard.jaccard_join(read_documents(spark, data_dir)).documents.drop(
        "representative_id"
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the sequence and offset of every document piece after packing into 1,024-token sequences."""
    return pack_for_training(read_documents(spark, data_dir), tokenizer_dir).drop("ids")


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the documents and return the pieces with their token `ids` and a CRC32 checksum of those ids."""
    pieces = packing.pack_documents(
        docs, get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir), END_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
