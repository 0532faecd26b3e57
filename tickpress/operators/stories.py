"""Group articles into stories by detecting duplicate text across links, channels and days."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickpress.functions.expressions import digest
from tickpress.functions.text import collapse_space
from tickpress.operators.articles import extract_alias_mentions, clean_descriptions
from tickpress.operators.components import connected_components
from tickpress.operators.mentions import join_tickers
from tickpress.operators.shaping import join_summary
from tickpress.session import materialize


def text_id() -> Column:
    """Return a hash of the cleaned description after normalizing whitespace."""
    return digest(collapse_space(F.col("description")))


def count_new_stories(scored: DataFrame, aliases: DataFrame) -> DataFrame:
    """Count all mentions and first-seen stories per company and feed day, with the new stories' mean sentiment."""
    mentions = extract_alias_mentions(
        scored, "feed_day", "sentiment", text_id().alias("text_id")
    )
    story_days = mentions.groupBy("company_alias", "text_id", "feed_day").agg(
        F.count("*").alias("mentions"), F.min("sentiment").alias("sentiment")
    )
    # Each story is already aggregated to one row per day, so duplicates cannot skew this window.
    is_new = F.col("feed_day") == F.min("feed_day").over(
        Window.partitionBy("company_alias", "text_id")
    )
    daily_metrics = (
        story_days.withColumn("is_new", is_new)
        .groupBy("company_alias", "feed_day")
        .agg(
            F.sum("mentions").alias("mention_count"),
            F.count_if("is_new").alias("new_story_count"),
            F.avg(F.when(F.col("is_new"), F.col("sentiment"))).alias(
                "new_story_sentiment"
            ),
        )
    )
    return join_tickers(daily_metrics, aliases).select(
        "company", *daily_metrics.columns[1:]
    )


def compute_story_spread(items: DataFrame) -> DataFrame:
    """For each link, return its story's origin and the number of links and channels the story reached.

    A story is a connected component of links that ever shared the same text, so it covers chains of
    edits and reprints of any length. Links that share a text are connected to one hub link rather than
    pairwise, so the graph has no more edges than there are items.
    """
    empty_text_ids = [digest(F.lit(text).cast("string")) for text in (None, "")]
    versions = materialize(
        clean_descriptions(items.filter(F.isnotnull("link")))
        .groupBy("link", text_id().alias("text_id"), "channel_code")
        .agg(F.min("fetched_at").alias("fetched_at"))
    )
    versions_by_text = versions.filter(~F.col("text_id").isin(empty_text_ids)).groupBy(
        "text_id"
    )
    duplicate_texts = versions_by_text.agg(
        F.min("link").alias("hub"), F.max("link").alias("other")
    ).filter(F.col("hub") != F.col("other"))
    edges = join_summary(versions, duplicate_texts.drop("other"), ["text_id"]).select(
        "link", "hub"
    )
    components = connected_components(edges).toDF("link", "story")
    members = join_summary(versions, components, ["link"], "left").withColumn(
        "story", F.coalesce("story", "link")
    )
    stories = members.groupBy("story").agg(
        F.min(F.struct("fetched_at", "link"))["link"].alias("origin_link"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.count_distinct("link").alias("link_count"),
        F.count_distinct("channel_code").alias("channel_count"),
    )
    return join_summary(
        members.select("story", "link").distinct(), stories, ["story"]
    ).drop("story")
