"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All but the last
preserve the input schema. Each result is checkpointed as Parquet under `spark.checkpoint.dir` and
read back, so losing an executor only requires recomputing part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpress.functions.expressions import quoted
from tickpress.llm import jaccard, mixing, quality_rules, queries, substrings
from tickpress.llm.corpus import store


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules, including those with null or empty text."""
    flagged_df = quality_rules.apply_quality_rules(
        _pack_columns(docs, "lang"), quality_rules.fit_language_profiles(docs)
    )
    return _unpack_columns(flagged_df.filter("kept"), docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates. Output IDs are unique and non-null."""
    return jaccard.drop_near_duplicates(docs).select(*map(quoted, docs.columns))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans that appear in an earlier document, and drop documents whose words are all removed."""
    deduped_df = substrings.remove_duplicate_spans(_pack_columns(docs, "doc_id"))
    return _refresh_n_chars(
        _unpack_columns(deduped_df.filter("n_removed = 0 OR n_removed < n_words"), docs)
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources by weight. A document appears under the same ID in every epoch that samples from it."""
    mixed_df = mixing.mix_sources(docs, queries.rotating_weights).documents()
    return _refresh_n_chars(mixed_df.select(*map(quoted, docs.columns)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and assign each piece a position in a training sequence."""
    return queries.pack_for_training(docs)


STAGES = [
    ("quality_rules", keep_clean),
    ("jaccard_join", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the packed pieces."""
    df = queries.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        df = store(stage(spark, df, sf_dir))
    return df


def _pack_columns(docs: DataFrame, required_col: str) -> DataFrame:
    """Select `text` and `required_col`, nesting all non-text columns in a struct so operators cannot overwrite them."""
    return docs.select(
        "text",
        required_col,
        F.struct(*map(quoted, docs.drop("text").columns)).alias("others"),
    )


def _unpack_columns(packed_df: DataFrame, docs: DataFrame) -> DataFrame:
    return packed_df.select("text", "others.*").select(*map(quoted, docs.columns))


def _refresh_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute `n_chars` from `text` if the column is present."""
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )
