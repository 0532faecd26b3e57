"""Predict whether a stock rises on the next trading day from the current day's news and prices."""

import datetime as dt

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickpress.functions.stats import has_distinct_values
from tickpress.operators.market_news import join_financial_and_media

# Relative moves saturate (via tanh) at about this size, so that a price spike cannot dominate the fit.
_LARGE_MOVE = 0.05


def build_labelled_days(
    spreads: DataFrame, media: DataFrame, test_start_date: dt.date
) -> DataFrame:
    """Return the analysis rows whose next bar has a non-null move, adding `next_date`, `went_up` and `is_test`.

    The train/test split uses the label's date, so no test-period data leaks into the training set.
    """
    company_window = Window.partitionBy("company").orderBy("trade_date")
    next_day_columns = {
        "next_date": F.lead("trade_date").over(company_window),
        "went_up": F.lead("close_open_difference").over(company_window) > 0,
    }
    labelled_days = join_financial_and_media(
        spreads.withColumns(next_day_columns), media
    ).filter(F.isnotnull("went_up"))
    return labelled_days.withColumn("is_test", F.col("next_date") >= test_start_date)


def fit_direction_model(labelled_days: DataFrame) -> LogisticRegressionModel | None:
    """Fit a logistic regression, or return None unless both classes are present."""
    if not labelled_days.agg(has_distinct_values(F.col("went_up"))).first()[0]:
        return None
    examples = labelled_days.select(
        _build_features(), F.col("went_up").cast("double").alias("label")
    )
    return LogisticRegression(regParam=0.05).fit(examples)


def predict_direction(
    analysis: DataFrame, model: LogisticRegressionModel | None
) -> DataFrame:
    """Add `up_probability` to rows of the analysis table, defaulting to 0.5 if there is no model."""
    if model is None:
        return analysis.withColumn("up_probability", F.lit(0.5))
    scored = model.transform(analysis.select("*", _build_features()))
    return scored.select(
        *analysis.columns, vector_to_array("probability")[1].alias("up_probability")
    )


def evaluate_direction(predictions: DataFrame) -> DataFrame:
    """Return one row with the day count, the share of up days, the accuracy and the area under the ROC curve."""
    labelled_predictions = predictions.withColumn(
        "label", F.col("went_up").cast("double")
    )
    auc = None
    if labelled_predictions.agg(has_distinct_values(F.col("label"))).first()[0]:
        auc = BinaryClassificationEvaluator(rawPredictionCol="up_probability").evaluate(
            labelled_predictions
        )
    return labelled_predictions.agg(
        F.count("*").alias("test_days"),
        F.avg("label").alias("up_share"),
        F.avg(
            ((F.col("up_probability") > 0.5) == F.col("went_up")).cast("double")
        ).alias("accuracy"),
        F.lit(auc).cast("double").alias("area_under_roc"),
    )


def _build_features() -> Column:
    """Build the features known at market close: sentiment, log mentions, their interaction, move and range."""
    sentiment = F.col("mean_sentiment")
    log_mentions = F.log1p("mention_count")

    def scale_spread(column: str) -> Column:
        return F.coalesce(
            F.tanh(F.try_divide(F.col(column), F.abs("open_price") * _LARGE_MOVE)),
            F.lit(0.0),
        )

    features = [
        sentiment,
        log_mentions,
        sentiment * log_mentions,
        scale_spread("close_open_difference"),
        scale_spread("high_min_difference"),
    ]
    return array_to_vector(F.array(*features)).alias("features")
