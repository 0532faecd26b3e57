"""Train a classifier for article tone (-1, 0 or 1) from reader ratings.

The model is naive Bayes on binary word-occurrence features. Training is a single counting pass, so it
is deterministic, and on short, noisy texts the model performs as well as logistic regression.
"""

from collections.abc import Mapping

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, IndexToString
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickpress.functions.stats import pearson
from tickpress.functions.text import words
from tickpress.operators.articles import (
    to_link_versions,
    clean_descriptions,
    get_latest_versions,
)
from tickpress.operators.sentiment import Scorer
from tickpress.operators.shaping import join_summary

TONES = (-1, 0, 1)
# Number of hash buckets. Feature hashing bounds the model size without dropping any words.
NUM_FEATURES = 1 << 20


def get_latest_descriptions(items: DataFrame) -> DataFrame:
    """Return each link's latest cleaned `description` and first fetch time, skipping links where it is null."""
    latest = clean_descriptions(
        get_latest_versions(to_link_versions(items)).filter(F.isnotnull("description"))
    )
    return latest.select("link", "first_fetched_at", "description")


def join_tone_labels(links: DataFrame, labels: DataFrame) -> DataFrame:
    """Join links to their labels, returning one row per link and `tone` with the count in `ratings`."""
    rating_counts = (
        labels.filter(F.col("tone").isin(*TONES))
        .groupBy("link", "tone")
        .agg(F.count("*").alias("ratings"))
    )
    return links.join(rating_counts, "link")


def fit_tone_model(examples: DataFrame) -> PipelineModel | None:
    """Fit the classifier on labelled descriptions, or return None if they contain no words."""
    examples = _with_hashed_words(examples).filter(F.array_size("words") > 0)
    tones = sorted(examples.agg(F.collect_set("tone")).first()[0])
    if not tones:
        return None
    stages = [
        # Only observed hashes become features; smoothing over all the empty buckets would outweigh the counts.
        CountVectorizer(
            inputCol="words", outputCol="features", binary=True, vocabSize=NUM_FEATURES
        ),
        NaiveBayes(weightCol="ratings", smoothing=5.0),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_tone",
            labels=[str(tone) for tone in tones],
        ),
    ]
    return Pipeline(stages=stages).fit(
        examples.withColumn("label", F.array_position(F.lit(tones), F.col("tone")) - 1)
    )


def predict_tone(articles: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add `predicted_tone` to rows with a cleaned `description`, defaulting to neutral if there is no model."""
    if model is None:
        return articles.withColumn("predicted_tone", F.lit(0))
    return model.transform(_with_hashed_words(articles)).select(
        *articles.columns, F.col("predicted_tone").cast("int")
    )


def make_tone_scorer(model: PipelineModel) -> Scorer:
    """Return a scorer for the article jobs that uses the predicted tone as the sentiment."""

    def score(articles: DataFrame) -> DataFrame:
        sentiment = F.when(
            F.isnotnull("description"), F.col("predicted_tone").cast("double")
        )
        return (
            predict_tone(articles, model)
            .withColumn("sentiment", sentiment)
            .drop("predicted_tone")
        )

    return score


def evaluate_tone_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the rating count, the accuracy over ratings and the majority-class baseline."""
    correct_ratings = F.when(
        F.col("predicted_tone") == F.col("tone"), F.col("ratings")
    ).otherwise(0)
    counts_by_tone = predictions.groupBy("tone").agg(
        F.sum("ratings").alias("ratings"), F.sum(correct_ratings).alias("right")
    )
    return counts_by_tone.agg(
        F.coalesce(F.sum("ratings"), F.lit(0)).alias("test_examples"),
        (F.sum("right") / F.sum("ratings")).alias("accuracy"),
        (F.max("ratings") / F.sum("ratings")).alias("commonest_share"),
    )


def evaluate_scorers(
    items: DataFrame,
    labels: DataFrame,
    scorers: Mapping[str, Scorer],
    neutral_threshold: float = 0.1,
) -> DataFrame:
    """Evaluate each scorer by comparing its sentiment for a link's latest text with the link's ratings.

    For `accuracy`, a sentiment within `neutral_threshold` of 0 is neutral; any other is classified by its sign.
    Each rated link is scored once, regardless of how many ratings it has.
    """
    ratings = labels.filter(F.col("tone").isin(*TONES))
    links = get_latest_descriptions(
        join_summary(items, ratings.select("link").distinct(), ["link"], "left_semi")
    )
    for name, scorer in scorers.items():
        links = scorer(links).select(*links.columns, F.col("sentiment").alias(name))
    scored_ratings = join_summary(ratings, links.select("link", *scorers), ["link"])
    sentiment = F.col("sentiment")
    tone = F.col("tone")
    predicted_tone = F.when(F.abs(sentiment) <= neutral_threshold, 0).otherwise(
        F.signum(sentiment)
    )
    return (
        scored_ratings.unpivot("tone", list(scorers), "scorer", "sentiment")
        .groupBy("scorer")
        .agg(
            F.count("*").alias("rating_count"),
            F.avg((predicted_tone == tone).cast("double")).alias("accuracy"),
            pearson(sentiment, tone).alias("correlation"),
        )
    )


def _with_hashed_words(articles: DataFrame) -> DataFrame:
    def hash_word(word: Column) -> Column:
        return F.pmod(F.xxhash64(word), F.lit(NUM_FEATURES)).cast("string")

    return articles.withColumn(
        "words",
        F.coalesce(F.transform(words(F.col("description")), hash_word), F.array()),
    )
