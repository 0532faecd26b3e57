"""Queries that train and evaluate models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpress.functions.times import parse_day
from tickpress.models.clusters import cluster_by_volatility, compute_median_volatility
from tickpress.models.regression import fit_company_regressions, fit_huber_regression
from tickpress.models.tone import evaluate_scorers
from tickpress.operators.bars import build_daily_bars, add_price_spreads
from tickpress.plans.market import FIRST_TRADE_DATE
from tickpress.plans.training import discover_topics, train_direction, train_tone
from tickpress.queries.inputs import InputTables


def fit_price_move_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each company's daily price change on sentiment and mention count.

    Fits a separate least-squares model per company. Estimates are null when there are too few days or
    the features are constant or collinear.
    """
    return fit_company_regressions(InputTables(spark, data_dir).analysis())


def robust_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an outlier-robust linear regression of price change on sentiment.

    Minimises the Huber loss over all points, so residuals larger than 1 are penalised linearly rather
    than quadratically.
    """
    analysis_df = InputTables(spark, data_dir).analysis()
    return fit_huber_regression(
        analysis_df.select(
            F.col("mean_sentiment").alias("x"),
            F.col("close_open_difference").alias("y"),
        )
    )


def cluster_companies_by_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all companies into low, medium and high volatility groups.

    Features are median daily spreads as a percentage of the open, so neither price level nor outliers
    dominate. A company needs at least five days of prices.
    """
    spreads_df = add_price_spreads(
        build_daily_bars(InputTables(spark, data_dir).ticks, FIRST_TRADE_DATE)
    )
    return cluster_by_volatility(compute_median_volatility(spreads_df))


def learn_article_tone(
    spark: SparkSession, data_dir: str, test_from: str = "2024-01-25"
) -> DataFrame:
    """Predict each link's sentiment with a model trained on labelled links older than `test_from`.

    This is an alternative to a manually maintained lexicon. Newer links form the test set, and the
    model is saved with its test accuracy.
    """
    inputs = InputTables(spark, data_dir)
    return train_tone(
        inputs.table("rss_items"),
        inputs.table("tone_labels"),
        inputs.output("tone"),
        parse_day(test_from),
    )


def predict_next_day_direction(
    spark: SparkSession, data_dir: str, test_from: str = "2024-01-26"
) -> DataFrame:
    """Predict the probability that a company's share price rises on its next trading day.

    Features use only data available at the day's close. The model is trained on outcomes up to
    `test_from`, evaluated on later ones, and saved with its test metrics.
    """
    inputs = InputTables(spark, data_dir)
    return train_direction(
        inputs.followed_spreads(),
        inputs.dated_media(),
        inputs.output("direction"),
        parse_day(test_from),
    )


def discover_news_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an eight-topic model to the articles and return each topic's share and sentiment per company.

    This shows what a company is in the news for and which topics raise or lower its sentiment.
    `top_words` describes each topic.
    """
    inputs = InputTables(spark, data_dir)
    return discover_topics(
        inputs.table("rss_items"), inputs.matcher, inputs.lexicon, inputs.aliases
    )


def compare_sentiment_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the word-list and rule-based scorers against readers' ratings.

    Returns one row per scorer. Use it to decide whether to run the article jobs with `--phrases`.
    """
    inputs = InputTables(spark, data_dir)
    scorers = {
        "word_list": inputs.lexicon.score_words,
        "rule_based": inputs.phrase_scorer,
    }
    return evaluate_scorers(
        inputs.table("rss_items"), inputs.table("tone_labels"), scorers
    )
