"""Rank the words that drive each company's sentiment, and find frequent words missing from the lexicon."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickpress.functions.text import words
from tickpress.operators.articles import extract_alias_mentions
from tickpress.operators.mentions import join_tickers
from tickpress.operators.sentiment import Lexicon
from tickpress.session import materialize


def rank_sentiment_words(
    tagged: DataFrame, lexicon: Lexicon, aliases: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each company's `top_n` words by absolute contribution (occurrences times polarity)."""
    with_polarities = lexicon.look_up(tagged, words(F.col("description")))
    sentiment_words = F.zip_with(
        "words", "polarities", lambda word, polarity: F.when(polarity != 0, word)
    )
    mentions = extract_alias_mentions(
        with_polarities, F.sort_array(F.array_compact(sentiment_words)).alias("words")
    )
    # The array is sorted, so a word's first occurrence in an article is the one that differs from the previous element.
    is_first_occurrence = ~F.get("words", F.col("at") - 1).eqNullSafe(F.col("word"))
    # Use an outer explode: with a plain one, Catalyst would compute the words again just to filter out empty arrays.
    word_stats = (
        mentions.select(
            "company_alias", "words", F.posexplode_outer("words").alias("at", "word")
        )
        .groupBy("company_alias", "word")
        .agg(
            F.count("*").alias("occurrences"),
            F.count_if(is_first_occurrence).alias("article_count"),
        )
        .join(lexicon.entries, "word")
        .withColumn("contribution", F.col("occurrences") * F.col("polarity"))
    )
    rank_window = Window.partitionBy("company_alias").orderBy(
        F.abs("contribution").desc(), "word"
    )
    top_words = word_stats.withColumn(
        "rank_no", F.row_number().over(rank_window)
    ).filter(F.col("rank_no") <= top_n)
    return join_tickers(top_words, aliases).select(
        "company", "rank_no", "word", "occurrences", "article_count", "contribution"
    )


def find_unscored_words(
    articles: DataFrame, lexicon_entries: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Return the words not in `lexicon_entries` that account for at least `min_share` of all such occurrences.

    With partial aggregation, each task shuffles one count per word, so exact counts are cheap enough.
    """
    word_counts = (
        articles.select(F.explode(words(F.col("description"))).alias("word"))
        .groupBy("word")
        .count()
    )
    unscored_counts = materialize(
        word_counts.join(lexicon_entries, "word", "left_anti")
    )
    with_total = unscored_counts.withColumn(
        "total_words", unscored_counts.agg(F.sum("count")).scalar()
    )
    return with_total.filter(F.col("count") / F.col("total_words") >= min_share)
