"""Media coverage metrics per company, over time and by channel, independent of price data.

`daily_media` has one row per company and feed day, so window partition size is bounded by the number of days.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickpress.functions.times import floor_divide
from tickpress.operators.articles import article_id
from tickpress.operators.mentions import join_tickers

# A sketch with 2^14 registers uses at most 16 kB and has a relative error of about 0.8 percent.
REACH_HLL_PRECISION = 14


def detect_mention_spikes(
    daily_media: DataFrame,
    first_day: Column,
    lookback_days: int = 7,
    factor: float = 2,
    min_mentions: int = 3,
) -> DataFrame:
    """Find days when a company's mentions exceed `factor` times its mean over the prior `lookback_days` calendar days.

    Days too close to `first_day`, the start of the archive, lack a full baseline and are skipped.
    """
    lookback_window = (
        Window.partitionBy("company")
        .orderBy(F.unix_date("feed_day"))
        .rangeBetween(-lookback_days, -1)
    )
    with_prior_mentions = daily_media.withColumn(
        "earlier", F.coalesce(F.sum("mention_count").over(lookback_window), F.lit(0))
    )
    mentions = F.col("mention_count")
    prior_mentions = F.col("earlier")
    eligible_days = with_prior_mentions.filter(
        F.datediff("feed_day", first_day) >= lookback_days
    )
    return eligible_days.filter(
        (mentions >= min_mentions)
        & (mentions * lookback_days > prior_mentions * factor)
    ).select(
        "company",
        "feed_day",
        "mention_count",
        (prior_mentions / lookback_days).alias("baseline"),
        "mean_sentiment",
    )


def sentiment_index(daily_media: DataFrame, half_life_days: int = 3) -> DataFrame:
    """Compute the exponentially decayed mention count and weighted mean sentiment to date, per company and day.

    Uses forward decay: giving later days larger weights turns the decay into a running sum. The weights
    would overflow over the years, so they reset at the start of each fixed-length period (`era`), and
    the totals of earlier eras are decayed and added back.
    """
    era_days = 256 * half_life_days
    epoch_day = F.unix_date("feed_day")

    def exponential_weight(days: Column) -> Column:
        return F.pow(F.lit(2.0), days / half_life_days)

    company_window = Window.partitionBy("company").orderBy("feed_day")
    era_window = Window.partitionBy("company", "era").orderBy("feed_day")
    weighted_sums = (
        F.sum(F.col(name) * exponential_weight(epoch_day - F.col("era")))
        .over(era_window)
        .alias(name)
        for name in ("mention_count", "sentiment_sum")
    )
    running_totals = (
        daily_media.repartition("company")
        .withColumn("era", floor_divide(epoch_day, era_days) * era_days)
        .withColumns(
            {
                "so_far": F.struct("era", *weighted_sums),
                "ends_era": F.lead("feed_day").over(era_window).isNull(),
            }
        )
    )
    completed_eras = F.collect_list(F.when(F.col("ends_era"), F.col("so_far")))
    era_totals = F.array_append(
        completed_eras.over(company_window.rowsBetween(Window.unboundedPreceding, -1)),
        F.col("so_far"),
    )

    def decayed_sum(name: str) -> Column:
        return F.aggregate(
            "eras",
            F.lit(0.0),
            lambda acc, era: acc
            + era[name] * exponential_weight(era["era"] - epoch_day),
        )

    return running_totals.withColumn("eras", era_totals).select(
        "company",
        "feed_day",
        decayed_sum("mention_count").alias("attention"),
        (decayed_sum("sentiment_sum") / decayed_sum("mention_count")).alias(
            "sentiment_index"
        ),
    )


def compute_channel_sentiment(channel_media: DataFrame, items: DataFrame) -> DataFrame:
    """Compute each company's share of a channel's articles and its mean sentiment across all other channels."""
    article_ids = items.select(
        F.col("channel_code").alias("channel"), article_id().alias("article_id")
    )
    article_counts = article_ids.distinct().groupBy("channel").count()
    company_window = Window.partitionBy("company")
    others_sum, others_count = (
        F.sum(name).over(company_window) - F.col(name)
        for name in ("sentiment_sum", "mention_count")
    )
    with_others_sentiment = channel_media.withColumn(
        "others_sentiment", F.try_divide(others_sum, others_count)
    )
    return with_others_sentiment.join(
        article_counts, F.col("channel_code").eqNullSafe(F.col("channel"))
    ).select(
        "channel_code",
        "company",
        "mention_count",
        "mean_sentiment",
        (F.col("mention_count") / F.col("count")).alias("coverage_share"),
        "others_sentiment",
    )


def build_reach_sketches(mentions: DataFrame, aliases: DataFrame) -> DataFrame:
    """Compute the mention count and a HyperLogLog sketch of the links per company and day."""
    daily_sketches = (
        mentions.dropna(subset=["link", "feed_day"])
        .groupBy("company_alias", "feed_day")
        .agg(
            F.count("*").alias("mention_count"),
            F.hll_sketch_agg(F.xxhash64("link"), REACH_HLL_PRECISION).alias("links"),
        )
    )
    return join_tickers(daily_sketches, aliases).select(
        "company", "feed_day", "mention_count", "links"
    )


def reach(sketches: DataFrame, period: Column) -> DataFrame:
    """Roll up mentions and approximate distinct links per company and `period`, any expression of the feed day."""
    return sketches.groupBy("company", period).agg(
        F.sum("mention_count").alias("mention_count"),
        F.hll_sketch_estimate(F.hll_union_agg("links")).alias("approx_links"),
    )


def tone_gap(news: DataFrame, blogs: DataFrame) -> DataFrame:
    """Compare news and blog mention counts and sentiment for each company and day present in either source."""
    join_keys = ["company", "feed_day"]
    news, blogs = (
        media.selectExpr(
            *join_keys,
            f"mention_count AS {source}_count",
            f"mean_sentiment AS {source}_sentiment",
        )
        for source, media in (("news", news), ("blog", blogs))
    )
    joined = news.join(blogs, join_keys, "full").fillna(
        {"news_count": 0, "blog_count": 0}
    )
    return joined.withColumn(
        "tone_gap", F.col("blog_sentiment") - F.col("news_sentiment")
    )
