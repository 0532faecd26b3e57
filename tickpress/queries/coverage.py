"""Queries on company news coverage that do not use price data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpress.operators import coverage, peers, stories
from tickpress.operators.articles import extract_alias_mentions
from tickpress.operators.market_news import NewsRules
from tickpress.operators.shaping import repartition_if_small
from tickpress.operators.vocabulary import rank_sentiment_words
from tickpress.queries.inputs import InputTables
from tickpress.sinks.tables import FolderTable


def channel_company_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coverage and mean sentiment per channel and company, with the other channels' sentiment.

    This shows whether a company's sentiment reflects a consensus or the bias of a single channel.
    """
    inputs = InputTables(spark, data_dir)
    return coverage.compute_channel_sentiment(
        inputs.rules.media_by(inputs.items, "channel_code"), inputs.items
    )


def blog_versus_news_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each company's daily mentions and sentiment between the outlets' blogs and their news.

    `tone_gap` is blog sentiment minus news sentiment, or null on days with only one source. Both use the
    rule-based scorer, since informal text is misread unless negation, intensifiers and emoticons are handled.
    """
    inputs = InputTables(spark, data_dir)
    rules = NewsRules(inputs.matcher, inputs.phrase_scorer, inputs.aliases)
    return coverage.tone_gap(
        rules.daily_media(inputs.items),
        rules.daily_media(repartition_if_small(inputs.table("blog_items"))),
    )


def mention_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a company's mention count exceeded twice its mean over the previous week.

    Days without mentions count as 0 in that mean. A spike requires at least three mentions, and the
    first week of the archive is excluded.
    """
    inputs = InputTables(spark, data_dir)
    return coverage.detect_mention_spikes(
        inputs.rules.daily_media(inputs.items), inputs.first_feed_day()
    )


def smoothed_sentiment_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily, exponentially weighted sentiment index per company with a three-day half-life.

    A single day's mean is noisy when there are few articles. `attention` is the sum of the article
    weights in the index.
    """
    inputs = InputTables(spark, data_dir)
    return coverage.sentiment_index(inputs.rules.daily_media(inputs.items))


def sentiment_word_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten words that contribute most to each company's sentiment.

    Use this to explain a score and to find lexicon words with a different meaning in a company's industry.
    """
    inputs = InputTables(spark, data_dir)
    return rank_sentiment_words(inputs.mentioning(), inputs.lexicon, inputs.aliases)


def approx_company_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct links per company and week by merging stored daily sketches.

    Daily distinct counts are not additive, but their sketches can be merged into weeks or any other
    period without rescanning the articles.
    """
    inputs = InputTables(spark, data_dir)
    sketch_table = FolderTable(spark, inputs.output("summaries"), ("feed_day",))
    sketch_table.overwrite(
        coverage.build_reach_sketches(
            extract_alias_mentions(inputs.mentioning(), "link", "feed_day"),
            inputs.aliases,
        )
    )
    return coverage.reach(
        sketch_table.read(),
        F.date_sub("feed_day", F.weekday("feed_day")).alias("week_start"),
    )


def company_co_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shared article count, overlap and mean sentiment of companies mentioned together.

    There is one row per pair of aliases. `overlap` is the Jaccard similarity: articles that mention
    both, divided by articles that mention either.
    """
    inputs = InputTables(spark, data_dir)
    return peers.compute_co_mentions(inputs.lexicon.score_words(inputs.mentioning()))


def company_news_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build peer groups by linking each company to its nearest neighbour by co-mentions.

    Similarity is the `overlap` from `company_co_mentions`. Each group is a connected component of the
    resulting graph, labelled with its first alias in sort order.
    """
    inputs = InputTables(spark, data_dir)
    return peers.build_news_groups(inputs.mentioning(), inputs.matcher.patterns)


def unique_story_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily mention counts with the count and mean sentiment of new, deduplicated stories.

    Syndicated stories inflate the mention count. Texts that differ only in markup or whitespace are
    treated as one story, which counts as new on the day it first appears.
    """
    inputs = InputTables(spark, data_dir)
    dated_df = inputs.mentioning().filter(F.isnotnull("feed_day"))
    return stories.count_new_stories(
        inputs.lexicon.score_words(dated_df), inputs.aliases
    )


def trace_story_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each link, return its story's origin and the number of links and channels the story reached.

    A story is a connected component of links, joined transitively by reprints and edits.
    """
    return stories.compute_story_spread(InputTables(spark, data_dir).items)
