"""Model training jobs.

Each run saves its model under `models` in the job's output folder, and its test metrics to the `reports`
table there. Earlier models are retained so that jobs still using them are unaffected.
"""

import datetime as dt

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpress.functions.expressions import digest
from tickpress.functions.text import words
from tickpress.functions.times import timestamp_ntz_literal
from tickpress.models.direction import (
    evaluate_direction,
    fit_direction_model,
    build_labelled_days,
    predict_direction,
)
from tickpress.models.tone import (
    fit_tone_model,
    get_latest_descriptions,
    predict_tone,
    join_tone_labels,
    evaluate_tone_accuracy,
)
from tickpress.models.topics import (
    assign_topics,
    summarize_company_topics,
    extract_weighted_terms,
    build_topic_labels,
)
from tickpress.operators.articles import clean_descriptions, deduplicate_raw_articles
from tickpress.operators.mentions import CompanyMatcher
from tickpress.operators.sentiment import Lexicon
from tickpress.session import cached, materialize
from tickpress.sinks.tables import FolderTable


def train_tone(
    items: DataFrame, labels: DataFrame, output: str, test_from: dt.date
) -> DataFrame:
    """Train the tone model on links first fetched before `test_from`, evaluate on the rest, and score all links."""
    is_test = (F.col("first_fetched_at") >= timestamp_ntz_literal(test_from)).alias(
        "is_test"
    )
    links = materialize(
        get_latest_descriptions(items).select("link", is_test, "description")
    )
    with cached(
        join_tone_labels(links.filter(~F.col("is_test")), labels)
    ) as training_data:
        model = fit_tone_model(training_data)
    _save(
        output,
        model,
        evaluate_tone_accuracy(
            predict_tone(join_tone_labels(links.filter("is_test"), labels), model)
        ),
    )
    return predict_tone(links, model).drop("description")


def train_direction(
    spreads: DataFrame, media: DataFrame, output: str, test_from: dt.date
) -> DataFrame:
    """Train the next-day direction model on outcomes before `test_from`, evaluate on the rest, and score all days."""
    labelled_days = materialize(build_labelled_days(spreads, media, test_from))
    model = fit_direction_model(labelled_days.filter(~F.col("is_test")))
    predictions = predict_direction(labelled_days, model)
    _save(output, model, evaluate_direction(predictions.filter("is_test")))
    return predictions.select(
        "company", "trade_date", "next_date", "went_up", "is_test", "up_probability"
    )


def discover_topics(
    items: DataFrame,
    matcher: CompanyMatcher,
    lexicon: Lexicon,
    aliases: DataFrame,
    num_topics: int = 8,
) -> DataFrame:
    """Fit `num_topics` topics to all articles, and return each company's coverage and tone by topic.

    Company names and sentiment words are excluded so they do not dominate the topics. Texts are deduplicated
    before fitting so that a widely syndicated story does not become a topic of its own.
    """
    cleaned = clean_descriptions(
        deduplicate_raw_articles(items.filter(F.isnotnull("description")))
    )
    scored = lexicon.score_words(matcher.tag(cleaned))
    tokenized = scored.select(
        "mentioned", "sentiment", words(F.col("description")).alias("words")
    )
    articles = materialize(
        tokenized.withColumn("text_id", digest(F.array_join("words", " ")))
    )
    company_words = matcher.patterns.select(
        F.explode(words(F.col("name_pattern"))).alias("word")
    )
    sentiment_words = lexicon.entries.filter(F.col("polarity") != 0).select("word")
    weighted_terms = extract_weighted_terms(
        materialize(articles.select("text_id", "words").distinct()),
        company_words.union(sentiment_words),
    )
    topics = assign_topics(weighted_terms, num_topics)
    return summarize_company_topics(
        articles, topics, build_topic_labels(weighted_terms, topics), aliases
    )


def read_reports(spark: SparkSession, output: str) -> DataFrame:
    """Return one row per training `run`, with its test metrics and `model` path (null if no model was trained)."""
    return _open_reports_table(spark, output).read()


def get_latest_model_path(spark: SparkSession, output: str) -> str:
    """Return the path of the most recently trained model in `output`."""
    run_id = (
        read_reports(spark, output)
        .filter(F.isnotnull("model"))
        .agg(F.max("run"))
        .first()[0]
    )
    if run_id is None:
        raise ValueError(f"No run in {output} has trained a model.")
    return f"{output}/models/{run_id}"


def _save(output: str, model: MLWritable | None, report: DataFrame) -> None:
    """Save the model before its report, so a report never references a partially written model."""
    run_id = f"{dt.datetime.now(dt.UTC):%Y%m%dT%H%M%S%f}"
    model_path = None if model is None else f"{output}/models/{run_id}"
    if model is not None:
        model.save(model_path)
    run_report = report.withColumns(
        {"model": F.lit(model_path).cast("string"), "run": F.lit(run_id)}
    )
    _open_reports_table(report.sparkSession, output).replace_partitions(run_report)


def _open_reports_table(spark: SparkSession, output: str) -> FolderTable:
    return FolderTable(spark, f"{output}/reports", ("run",))
