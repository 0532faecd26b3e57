"""Feed list parsing, the channel dimension table and per-channel activity metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickpress.operators.articles import article_id


def parse_feed_list(lines: DataFrame) -> DataFrame:
    """Parse lines with exactly two fields (URL and channel code), keeping the first line for each URL."""
    feeds = _split_fields(lines).filter(F.array_size("fields") == 2)
    return feeds.groupBy(F.col("fields")[0].alias("url")).agg(
        F.min_by(F.col("fields")[1], "line_no").alias("channel_code"),
        F.min("line_no").alias("line_no"),
    )


def find_rejected_feed_lines(lines: DataFrame) -> DataFrame:
    """Return the non-blank lines that produce no feed, with the rejection reason in `problem`."""
    rejected_lines = (
        _split_fields(lines)
        .filter(F.array_size("fields") > 0)
        .join(parse_feed_list(lines), "line_no", "left_anti")
    )
    reason = F.when(F.array_size("fields") == 2, "repeated_url").otherwise(
        "wrong_field_count"
    )
    return rejected_lines.select("line_no", "line_text", reason.alias("problem"))


def build_channel_dimension(lines: DataFrame) -> DataFrame:
    """Build one row per channel code. Feeds can share a code, so joining the raw list would duplicate articles."""
    urls = F.array_join(F.sort_array(F.collect_list("url")), " ")
    return (
        parse_feed_list(lines)
        .groupBy("channel_code")
        .agg(F.count("*").alias("feed_count"), urls.alias("feed_urls"))
    )


def summarize_channel_activity(items: DataFrame, channels: DataFrame) -> DataFrame:
    """Summarize item counts and deduplicated article counts per channel, including unlisted channels."""
    articles = items.groupBy("channel_code", "feed_day", article_id()).agg(
        F.count("*").alias("copies"), F.max("fetched_at").alias("fetched_at")
    )
    activity = articles.groupBy("channel_code").agg(
        F.sum("copies").alias("item_count"),
        F.count("*").alias("article_count"),
        F.count_distinct("feed_day").alias("active_days"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    status = (
        F.when(F.col("item_count") == 0, "silent")
        .when(F.col("feed_count") == 0, "unlisted")
        .otherwise("active")
    )
    all_channels = channels.select("channel_code", "feed_count").join(
        activity, "channel_code", "full"
    )
    return all_channels.fillna(0).withColumn("status", status)


def _split_fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn(
        "fields", F.regexp_extract_all("line_text", F.lit(r"[^ \t\r\n]+"), 0)
    )
