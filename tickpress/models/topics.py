"""Topic modelling of news articles using latent semantic analysis.

Short articles share too few terms to be clustered directly, so each is first projected onto the top
principal components of the term vectors. K-means then clusters the projections, one cluster per topic.
The components are computed by subspace iteration, which takes a few passes over the articles and needs
no term-by-term covariance matrix, so the vocabulary does not have to be truncated.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickpress.operators.mentions import join_tickers
from tickpress.operators.shaping import join_summary
from tickpress.session import materialize

# Number of hash buckets. Feature hashing bounds the model size without dropping any words.
NUM_FEATURES = 1 << 20
# Terms in more than this fraction of the articles carry no topic signal, regardless of language.
_MAX_DOC_FREQUENCY = 0.15
_WORDS_PER_LABEL = 8
# Oversampling with extra directions makes the leading components converge in few passes.
_PASSES, _SPARE_DIRECTIONS = 6, 8


def extract_weighted_terms(articles: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return one row per `text_id` and distinct `word`, with its inverse document frequency as `weight`.

    Drops terms above the maximum document frequency, any `word` in `stop_words`, and terms found in only one article.
    """
    num_articles = articles.count()
    terms = articles.select(
        "text_id", F.explode(F.array_distinct("words")).alias("word")
    )
    doc_frequencies = (
        terms.groupBy("word")
        .count()
        .filter(F.col("count").between(2, _MAX_DOC_FREQUENCY * num_articles))
    )
    idf_weights = doc_frequencies.join(stop_words, "word", "left_anti").select(
        "word", F.log(num_articles / F.col("count")).alias("weight")
    )
    return join_summary(terms, idf_weights, ["word"])


def assign_topics(terms: DataFrame, num_topics: int, seed: int = 1) -> DataFrame:
    """Fit up to `num_topics` topics to `extract_weighted_terms` output and give each `text_id` a 1-based `topic_no`."""
    entry = F.struct(
        F.pmod(F.xxhash64("word"), F.lit(NUM_FEATURES)).alias("feature"), "weight"
    )
    vectors = materialize(
        terms.groupBy("text_id").agg(
            F.sort_array(F.collect_list(entry)).alias("entries")
        )
    )
    num_articles = vectors.count()
    if not num_articles:
        return vectors.select("text_id", F.lit(0).alias("topic_no"))
    project = _fit_pca_projection(vectors, num_articles, num_topics, seed)

    def project_and_normalize(entries: pa.Array) -> pa.Array:
        points = project(entries)
        points /= np.linalg.norm(points, axis=1, keepdims=True).clip(min=1e-12)
        return pa.FixedSizeListArray.from_arrays(points.ravel(), points.shape[1]).cast(
            pa.list_(pa.float64())
        )

    point = F.arrow_udf(project_and_normalize, "array<double>")("entries").alias(
        "point"
    )
    points = materialize(vectors.select("text_id", point)).withColumn(
        "features", array_to_vector("point")
    )
    clustered = (
        KMeans(k=num_topics, seed=seed, tol=0.01, initSteps=3)
        .fit(points)
        .transform(points)
    )
    return materialize(
        clustered.select("text_id", (F.col("prediction") + 1).alias("topic_no"))
    )


def build_topic_labels(terms: DataFrame, topics: DataFrame) -> DataFrame:
    """Return each topic's `top_words`: the terms that are frequent in its articles and rare in others."""
    counts = terms.join(topics, "text_id").groupBy("word", "topic_no").count()
    scored = counts.withColumn(
        "merit", F.col("count") ** 2 / F.sum("count").over(Window.partitionBy("word"))
    )
    rank = F.row_number().over(
        Window.partitionBy("topic_no").orderBy(F.desc("merit"), "word")
    )
    top_terms = scored.withColumn("place", rank).filter(
        F.col("place") <= _WORDS_PER_LABEL
    )
    ranked_words = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    return top_terms.groupBy("topic_no").agg(
        F.array_join(ranked_words, " ").alias("top_words")
    )


def summarize_company_topics(
    articles: DataFrame, topics: DataFrame, labels: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Return the top words, article count, coverage share and mean sentiment for each company and topic.

    Articles with no terms left after filtering are assigned to topic 0.
    """
    topic_stats = (
        articles.select(
            "text_id", "sentiment", F.explode("mentioned").alias("company_alias")
        )
        .join(topics, "text_id", "left")
        .groupBy("company_alias", F.coalesce("topic_no", F.lit(0)).alias("topic_no"))
        .agg(
            F.count("*").alias("article_count"),
            F.avg("sentiment").alias("mean_sentiment"),
        )
    )
    coverage_share = F.col("article_count") / F.sum("article_count").over(
        Window.partitionBy("company")
    )
    return join_tickers(topic_stats.join(labels, "topic_no", "left"), aliases).select(
        "company",
        "topic_no",
        F.coalesce("top_words", F.lit("")).alias("top_words"),
        "article_count",
        coverage_share.alias("coverage_share"),
        "mean_sentiment",
    )


def _fit_pca_projection(
    vectors: DataFrame, num_articles: int, num_components: int, seed: int
) -> Callable[[pa.Array], np.ndarray]:
    """Return a function that projects sparse article vectors onto the top `num_components` principal components."""

    def normalize_entries(
        entries: pa.Array,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, feature index and L2-normalized weight of each sparse entry."""
        row_indices = np.repeat(np.arange(len(entries)), entries.value_lengths())
        features, weights = (field.to_numpy() for field in entries.flatten().flatten())
        return (
            row_indices,
            features,
            weights / np.sqrt(np.bincount(row_indices, weights**2))[row_indices],
        )

    def sum_by_feature(
        value_fn: Callable[[pa.Array], np.ndarray], num_columns: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the observed features and, for each, the weighted sum of its articles' rows from `value_fn`."""
        sum_columns = [f"sum_{i}" for i in range(num_columns)]

        def aggregate_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            row_indices, features, weights = normalize_entries(batch["entries"])
            unique_features, feature_indices = np.unique(features, return_inverse=True)
            sums = (
                np.bincount(feature_indices, weights * values[row_indices])
                for values in value_fn(batch["entries"]).T
            )
            return pa.record_batch([unique_features, *sums], ["feature", *sum_columns])

        schema = ", ".join(
            ["feature long", *(f"{name} double" for name in sum_columns)]
        )
        partial_sums = vectors.mapInArrow(
            lambda batches: map(aggregate_batch, batches), schema
        )
        features, *sums = (
            partial_sums.groupBy("feature")
            .sum(*sum_columns)
            .toArrow()
            .sort_by("feature")
            .columns
        )
        return features.to_numpy(), np.column_stack(sums)

    observed_features, mean = sum_by_feature(
        lambda entries: np.full((len(entries), 1), 1 / num_articles), 1
    )

    def make_projection(basis: np.ndarray) -> Callable[[pa.Array], np.ndarray]:
        def project(entries: pa.Array) -> np.ndarray:
            row_indices, features, weights = normalize_entries(entries)
            feature_indices = np.searchsorted(observed_features, features)
            return (
                np.column_stack(
                    [
                        np.bincount(row_indices, weights * component[feature_indices])
                        for component in basis.T
                    ]
                )
                - mean.T @ basis
            )

        return project

    basis = np.random.default_rng(seed).normal(
        size=(len(observed_features), num_components + _SPARE_DIRECTIONS)
    )
    for _ in range(_PASSES):
        basis = np.linalg.svd(
            sum_by_feature(make_projection(basis), basis.shape[1])[1],
            full_matrices=False,
        )[0]
    return make_projection(basis[:, :num_components])
