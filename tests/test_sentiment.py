"""Test the word-list and rule-based sentiment scorers."""

import pytest
from pyspark.sql import functions as F

from tests.support import (
    LOOKUP_TABLES,
    assert_rows_equal,
    day,
    make_df,
    item,
    table,
    write_dataset,
)
from tickpress.operators.sentiment import Lexicon
from tickpress.queries.articles import (
    approx_unscored_words,
    article_sentiment,
    rule_based_sentiment,
)
from tickpress.queries.coverage import blog_versus_news_tone
from tickpress.queries.learning import compare_sentiment_scorers


@pytest.fixture(params=[100, 1], ids=["looked up in the row", "joined"])
def lexicon(spark, request):
    return Lexicon(
        table(spark, "sentiment_lexicon", LOOKUP_TABLES["sentiment_lexicon"]),
        inline_limit=request.param,
    )


def make_descriptions_df(spark, rows):
    return make_df(spark, "description string", [row[:1] for row in rows])


def test_score_words_averages_polarity_of_lexicon_words(spark, lexicon):
    expected = [
        ("GOOD, good and not bad", 5, 3, 0.5 / 3),
        ("GOOD, good and not bad", 5, 3, 0.5 / 3),
        ("great but flat", 3, 2, 0.5),
        ("goodness égood", 2, 1, 0.5),
        ("so " * 20_000 + "bad", 20_001, 1, -0.5),
        ("nothing listed", 2, 0, 0.0),
        ("", 0, 0, 0.0),
        (None, None, None, None),
    ]
    assert_rows_equal(
        lexicon.score_words(make_descriptions_df(spark, expected)), expected
    )


def test_score_phrases_applies_default_rules(spark, lexicon):
    expected = [
        ("good", 1, 0, 0.5),
        ("Very\n good", 1, 0, 0.65),
        ("really very good", 1, 0, 0.5 * 1.3 * 1.3),
        ("extremely great", 1, 0, 1.0),
        ("slightly bad", 1, 0, -0.25),
        ("not good", 1, 1, -0.25),
        ("it isn't bad, it won’t good", 2, 2, 0.0),
        ("never a good year", 1, 1, -0.25),
        ("not very good", 1, 1, -0.25 / 1.3),
        ("no, good", 1, 0, 0.5),
        ("knot good, every good, not so good", 3, 0, 0.5),
        ("bad, then good news!!", 2, 0, (-0.5 + 0.5 * 1.25**2) / 2),
        ("bad" + "!" * 5000, 1, 0, -1.0),
        ("flat" + "!" * 5000, 1, 0, 0.0),
        ("good :-( :D.", 3, 0, 0.25),
        ("! see http://example.com not", 0, 0, 0.0),
        ("", 0, 0, 0.0),
        (None, None, None, None),
    ]
    assert_rows_equal(
        lexicon.score_phrases(make_descriptions_df(spark, expected)), expected
    )


def test_loads_intensifiers_and_emoticons_from_lookup_tables(spark, lexicon):
    emoticons = [
        (":(", -0.5),
        (":((", -1.0),
        ("\\o/", 0.75),
        ("🚀", 1.0),
        ("o_o", -0.25),
    ]
    intensities_df = table(spark, "word_intensities", [("quite", 1.5), ("bad", 2.0)])
    rules = lexicon.phrase_rules(
        intensities_df, table(spark, "emoticon_polarities", emoticons)
    )
    expected = [
        ("quite good, very good", 2, 0, 0.625),
        ("bad good", 1, 0, 1.0),
        ("not quite bad weather", 1, 1, 0.25 / 1.5),
        (":(( \\O/ o_o :)", 3, 0, -0.5 / 3),
        ("up🚀🚀 a:(", 2, 0, 1.0),
    ]
    assert_rows_equal(
        lexicon.score_phrases(make_descriptions_df(spark, expected), rules), expected
    )


def test_joins_blog_and_news_sentiment_by_company_and_day(spark, tmp_path):
    tables = {
        "rss_items": [item("Alpha is not good"), item("Alpha", feed_day=day(10))],
        "blog_items": [
            item("Alpha &lt;3"),
            item("Alpha &lt;3"),
            item("Alpha: quite good"),
        ],
        "word_intensities": [("quite", 1.5)],
        "emoticon_polarities": [("<3", 1.0)],
    }
    result_df = blog_versus_news_tone(
        spark, write_dataset(tmp_path, **tables, **LOOKUP_TABLES)
    )
    assert_rows_equal(
        result_df,
        [
            ("A", day(9), 1, -0.25, 2, 0.875, 1.125),
            ("A", day(10), 1, 0.0, 0, None, None),
        ],
    )


def test_rule_based_scorer_covers_all_word_list_matches(spark, data_root):
    rule_based_df, word_list_df = (
        query(spark, f"{data_root}/sf0.01")
        for query in (rule_based_sentiment, article_sentiment)
    )
    rule_based_count, phrase_count, negated_count, max_abs_sentiment = (
        rule_based_df.agg(
            F.count("sentiment"),
            F.sum("phrase_count"),
            F.sum("negated_count"),
            F.max(F.abs("sentiment")),
        ).first()
    )
    word_list_count, scored_count = word_list_df.agg(
        F.count("sentiment"), F.sum("scored_count")
    ).first()
    assert rule_based_count == word_list_count
    assert 0 < negated_count < scored_count <= phrase_count
    assert max_abs_sentiment <= 1


def test_unscored_word_counts_ignore_duplicate_articles(spark, tmp_path):
    items = [item("good " + "often " * 1997 + "twice twice once")] * 2 + [item(None)]
    result_df = approx_unscored_words(
        spark, write_dataset(tmp_path, rss_items=items, **LOOKUP_TABLES)
    )
    assert_rows_equal(result_df, [("often", 1997, 2000), ("twice", 2, 2000)])


def test_scorers_are_evaluated_against_each_valid_label(spark, tmp_path):
    items = [
        item("good", "up"),
        item("not good", "down"),
        item("not good", "down"),
        item(None, "blank"),
        item("bad"),
    ]
    labels = [
        ("up", 1),
        ("down", -1),
        ("down", -1),
        ("down", -1),
        ("down", 7),
        ("blank", 0),
        ("unknown", 1),
    ]
    data_dir = write_dataset(
        tmp_path, rss_items=items, tone_labels=labels, **LOOKUP_TABLES
    )
    assert_rows_equal(
        compare_sentiment_scorers(spark, data_dir),
        [("word_list", 4, 0.25, None), ("rule_based", 4, 1.0, 1.0)],
    )
