"""Test the fitted models against closed-form solutions, optimality conditions and held-out data."""

import itertools
import random
import string

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tests.support import (
    LOOKUP_TABLES,
    assert_rows_equal,
    at,
    day,
    make_df,
    item,
    table,
    write_dataset,
)
from tickpress.models.clusters import cluster_by_volatility
from tickpress.models.regression import fit_company_regressions, fit_huber_regression
from tickpress.models.tone import fit_tone_model, make_tone_scorer
from tickpress.plans.training import (
    get_latest_model_path,
    read_reports,
    train_direction,
    train_tone,
)
from tickpress.queries import learning
from tickpress.queries.inputs import InputTables


def test_company_regressions_match_least_squares(spark):
    rng = np.random.default_rng(1)
    sentiment = rng.normal(size=9)
    mentions = rng.integers(1, 9, 9)
    price_change = rng.normal(size=9)
    series = {
        "FIT": zip(price_change, sentiment, mentions),
        "SHORT": zip(price_change[:4], sentiment, mentions),
        "SAME_TONE": zip(price_change, [0.1] * 9, mentions),
        "COLLINEAR": zip(price_change, mentions / 10, mentions),
        "STILL": zip([0.1] * 9, sentiment, mentions),
    }
    schema = "company string, close_open_difference double, mean_sentiment double, mention_count bigint"
    daily_df = make_df(
        spark,
        schema,
        [(company, *row) for company, rows in series.items() for row in rows],
    )
    coefficients, [rss], *_ = np.linalg.lstsq(
        np.column_stack([np.ones(9), sentiment, mentions]), price_change
    )
    expected = [
        ("FIT", 9, *coefficients, 1 - rss / 9 / price_change.var()),
        ("STILL", 9, 0.1, 0.0, 0.0, None),
    ]
    expected += [
        (company, count, *[None] * 4)
        for company, count in [("SHORT", 4), ("SAME_TONE", 9), ("COLLINEAR", 9)]
    ]
    assert_rows_equal(fit_company_regressions(daily_df), expected)


def assert_minimizes_huber_loss(fit, x, y):
    """Assert that the gradient of the Huber loss is zero. The loss is convex, so this implies a global minimum."""
    residual = y - fit.intercept - fit.slope * x
    clipped_residual = residual.clip(-1, 1)
    assert fit.point_count == len(x)
    assert [clipped_residual.mean(), (clipped_residual * x).mean()] == pytest.approx(
        [0, 0], abs=1e-7
    )
    assert fit.mean_loss == pytest.approx(
        (clipped_residual * (residual - clipped_residual / 2)).mean()
    )


@pytest.mark.parametrize(("count", "noise"), [(2, 1), (300, 0.5), (31, 1000)])
def test_huber_regression_converges_with_heavy_tailed_noise(spark, count, noise):
    rng = np.random.default_rng(2)
    x = rng.uniform(-1, 1, count)
    y = 1 + 2 * x + noise * rng.standard_cauchy(count)
    assert_minimizes_huber_loss(
        fit_huber_regression(
            make_df(spark, "x double, y double", [*zip(x, y), (0.0, None)])
        ).first(),
        x,
        y,
    )


def test_huber_regression_requires_two_distinct_x_values(spark):
    assert_rows_equal(
        fit_huber_regression(
            make_df(spark, "x double, y double", [(0.1, 1.0), (0.1, 2.0)])
        ),
        [(2, None, None, None)],
    )


def test_sentiment_trend_minimizes_huber_loss_on_sample_data(spark, data_root):
    points_df = (
        InputTables(spark, f"{data_root}/sf0.01")
        .analysis()
        .select("mean_sentiment", "close_open_difference")
    )
    fit = learning.robust_sentiment_trend(spark, f"{data_root}/sf0.01").first()
    assert_minimizes_huber_loss(fit, *np.array(points_df.dropna().collect()).T)


def test_sample_data_clusters_are_compact_and_ordered(spark, data_root):
    companies_pdf = learning.cluster_companies_by_stability(
        spark, f"{data_root}/sf0.1"
    ).toPandas()
    features = companies_pdf[["range_pct", "move_pct"]]
    centroids = features.groupby(companies_pdf["cluster_no"]).mean()
    assert (
        list(centroids.index) == [1, 2, 3]
        and centroids["range_pct"].is_monotonic_increasing
    )
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) + 1 == companies_pdf["cluster_no"]).all()
    assert squared_distances.min(axis=1).mean() <= features.var(ddof=0).sum() / 2


def test_each_distinct_point_gets_own_cluster_when_fewer_than_k(spark):
    volatility_rows = [("A", 9.0, 1.0), ("B", 1.0, 2.0), ("C", 9.0, 1.0)]
    clusters_df = cluster_by_volatility(
        make_df(
            spark, "company string, move_pct double, range_pct double", volatility_rows
        )
    )
    assert_rows_equal(
        clusters_df.select("company", "cluster_no"), [("A", 1), ("B", 2), ("C", 1)]
    )


def test_tone_model_trains_only_on_links_before_cutoff(spark, tmp_path):
    cutoff = at("2024-01-25")
    items = [
        item("sunny <b>day</b>", "up"),
        item("rainy day", "down"),
        item(None, "blank"),
    ]
    items += [
        item("sunny", "new up", fetched_at=cutoff),
        item("rainy", "new down", fetched_at=cutoff),
    ]
    misleading_labels = [("new up", -1), ("new down", 1), ("up", 5)] * 50
    labels_df = table(
        spark, "tone_labels", [("up", 1), ("down", -1)] * 3 + misleading_labels
    )
    predictions_df = train_tone(
        table(spark, "rss_items", items), labels_df, str(tmp_path), day(25)
    )
    assert_rows_equal(
        predictions_df,
        [
            ("up", False, 1),
            ("down", False, -1),
            ("new up", True, 1),
            ("new down", True, -1),
        ],
    )
    assert_rows_equal(
        read_reports(spark, str(tmp_path)).drop("model", "run"), [(100, 0.0, 0.5)]
    )

    # A later run without labels must not replace the saved model.
    train_tone(
        table(spark, "rss_items", items), labels_df.limit(0), str(tmp_path), day(25)
    )
    scorer = make_tone_scorer(
        PipelineModel.load(get_latest_model_path(spark, str(tmp_path)))
    )
    assert_rows_equal(
        scorer(make_df(spark, "description string", [("Rainy!",), (None,)])),
        [("Rainy!", -1.0), (None, None)],
    )


@pytest.mark.parametrize(("labels", "tone"), [([], 0), ([("link", 1)], 1)])
def test_tone_model_handles_zero_or_one_label(spark, tmp_path, labels, tone):
    data_dir = write_dataset(
        tmp_path, rss_items=[item("text"), item("", "empty")], tone_labels=labels
    )
    assert_rows_equal(
        learning.learn_article_tone(spark, data_dir),
        [("link", False, tone), ("empty", False, tone)],
    )


def test_tone_model_beats_majority_baseline_on_held_out_links(spark, data_root):
    labels_df = InputTables(spark, f"{data_root}/sf0.1").table("tone_labels")
    test_pdf = (
        learning.learn_article_tone(spark, f"{data_root}/sf0.1")
        .where("is_test")
        .join(labels_df, "link")
        .toPandas()
    )
    baseline_accuracy = test_pdf["tone"].value_counts(normalize=True).max()
    assert (
        test_pdf["predicted_tone"] == test_pdf["tone"]
    ).mean() >= baseline_accuracy + 0.1


def test_direction_model_auc_beats_chance_on_held_out_days(spark, data_root):
    test_pdf = (
        learning.predict_next_day_direction(spark, f"{data_root}/sf0.1")
        .where("is_test")
        .toPandas()
    )
    probabilities = test_pdf["up_probability"].to_numpy()
    went_up = test_pdf["went_up"].to_numpy()
    assert ((probabilities >= 0) & (probabilities <= 1)).all()
    assert (probabilities[went_up][:, None] > probabilities[~went_up]).mean() >= 0.55


def test_direction_probability_is_half_for_single_class_training_set(spark, tmp_path):
    price_changes = [
        (day(1), -1.0),
        (day(2), 1.0),
        (day(5), 0.0),
        (day(6), None),
        (day(7), 1.0),
    ]
    daily_df = make_df(
        spark, "trade_date date, close_open_difference double", price_changes
    ).withColumn("company", F.lit("A"))
    predictions_df = train_direction(
        daily_df, daily_df.select("company", "trade_date"), str(tmp_path), day(5)
    ).drop("company")
    expected = [
        (day(1), day(2), True, False),
        (day(2), day(5), False, True),
        (day(6), day(7), True, True),
    ]
    assert_rows_equal(predictions_df, [(*row, 0.5) for row in expected])
    assert_rows_equal(
        read_reports(spark, str(tmp_path)).drop("run"), [(2, 0.5, 0.5, 0.5, None)]
    )


def test_recovers_synthetic_topics_with_company_and_sentiment(spark, tmp_path):
    rng = random.Random(9)
    subjects = {
        "ore": "Alpha good",
        "chip": "Beta bad",
        "ship": "Gamma",
        "bank": "nobody",
    }
    items = [item("Alpha great", "no theme")]
    for stem, subject in subjects.items():
        topic_words = [stem + letter for letter in "abcdefghijklmnopqrst"]
        items += [
            item(f"the {subject} {' '.join(rng.sample(topic_words, 8))}", f"{stem}{n}")
            for n in range(100)
        ]
    topics = learning.discover_news_topics(
        spark, write_dataset(tmp_path, rss_items=items, **LOOKUP_TABLES)
    ).collect()
    for company, stem, sentiment in [("A", "ore", 0.5), ("B", "chip", -0.5)]:
        company_topics = [
            row for row in topics if row.company == company and row.topic_no > 0
        ]
        assert sum(row.article_count for row in company_topics) == 100
        assert all(
            word.startswith(stem)
            for row in company_topics
            for word in row.top_words.split()
        )
        assert {row.mean_sentiment for row in company_topics} == {sentiment}
    assert_rows_equal(
        [row for row in topics if row.topic_no == 0], [("A", 0, "", 1, 1 / 101, 1.0)]
    )


def generate_words(count: int) -> list[str]:
    return [
        "".join(word)
        for word in itertools.islice(
            itertools.product(string.ascii_lowercase, repeat=5), count
        )
    ]


def test_recovers_topic_of_low_frequency_words(spark, tmp_path):
    rng = random.Random(3)
    common_words = generate_words(700)
    topic_words = [f"ore{letter}" for letter in "abcdefghijklmnopqrst"]
    items = [
        item(" ".join(["Beta", *rng.sample(common_words, 30)]), f"common{n}")
        for n in range(1200)
    ]
    items += [
        item(" ".join(["Alpha", *rng.sample(topic_words, 6)]), f"rare{n}")
        for n in range(60)
    ]
    topics_df = learning.discover_news_topics(
        spark, write_dataset(tmp_path, rss_items=items, **LOOKUP_TABLES)
    )
    company_topics = topics_df.where("company = 'A'").collect()
    assert company_topics and all(
        row.topic_no > 0 and set(row.top_words.split()) <= set(topic_words)
        for row in company_topics
    )


def test_tone_model_uses_rarest_words_in_large_vocabulary(spark):
    filler = " ".join(generate_words(70_000))
    training_rows = [(f"{filler} sunny", 1, 50), (f"{filler} rainy", -1, 50)]
    scorer = make_tone_scorer(
        fit_tone_model(
            make_df(
                spark, "description string, tone int, ratings bigint", training_rows
            )
        )
    )
    assert_rows_equal(
        scorer(make_df(spark, "description string", [("sunny",), ("rainy",)])),
        [("sunny", 1.0), ("rainy", -1.0)],
    )
