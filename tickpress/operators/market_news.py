"""Join price data with the news articles that mention each company.

Where possible, mentions are aggregated per company and day before the join to prices, so a heavily
covered company still contributes one row per day and does not skew the join.
"""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickpress import schemas
from tickpress.functions.times import epoch_micros, floor_divide, time_slot
from tickpress.operators.articles import extract_alias_mentions, mentioning
from tickpress.operators.bars import BAR_KEY, filter_dated_ticks
from tickpress.operators.mentions import (
    CompanyMatcher,
    join_tickers,
    filter_tracked_companies,
    mentioned_from_flags,
)
from tickpress.operators.sentiment import Scorer
from tickpress.operators.shaping import join_summary
from tickpress.session import materialize


@dataclass(frozen=True)
class NewsRules:
    """The company matcher, sentiment scorer and ticker-to-alias mapping used to process articles."""

    matcher: CompanyMatcher
    scorer: Scorer
    aliases: DataFrame

    def media_by(self, items: DataFrame, group_col: str) -> DataFrame:
        """Aggregate mention count, total sentiment and mean sentiment by ticker and the items' `group_col`."""
        mentions = extract_alias_mentions(
            self.scorer(mentioning(items, self.matcher)), group_col, "sentiment"
        )
        totals = mentions.groupBy("company_alias", group_col).agg(
            F.count("*").alias("mention_count"),
            F.sum("sentiment").alias("sentiment_sum"),
            F.avg("sentiment").alias("mean_sentiment"),
        )
        return join_tickers(totals, self.aliases).select("company", *totals.columns[1:])

    def daily_media(self, items: DataFrame) -> DataFrame:
        """Aggregate media metrics by ticker and feed day, including weekends."""
        return self.media_by(items.filter(F.isnotnull("feed_day")), "feed_day")

    def dated_media(self, items: DataFrame, since: dt.date | None = None) -> DataFrame:
        """Return daily media metrics from `since` onward, with the same join key as the bars."""
        daily_metrics = self.daily_media(
            items if since is None else items.filter(F.col("feed_day") >= since)
        )
        return daily_metrics.select(
            "company",
            F.col("feed_day").alias("trade_date"),
            "mean_sentiment",
            "mention_count",
        )

    def trading_day_media(
        self, items: DataFrame, ticks: DataFrame, since: dt.date | None = None
    ) -> DataFrame:
        """Return the same result as `select_media_aggregates` without building the joined table."""
        sessions = filter_tracked_companies(
            filter_dated_ticks(ticks, since).select(*BAR_KEY).distinct(), self.aliases
        )
        return self.dated_media(items, since).join(sessions, BAR_KEY, "left_semi")


def join_articles_to_bars(
    bars: DataFrame, enriched: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Join each bar to the same-day articles that mention its company, keeping unmatched bars with nulls.

    Flags are exploded to one row per alias, which makes this an equi-join on alias and date; testing
    them in the join condition would leave the date as the only join key. An outer join is avoided
    because Spark could neither broadcast the bars nor split a skewed company-day. Bars without news
    come from a separate anti join that needs only the flags and dates of the articles.
    """
    join_keys = ["company_alias", "trade_date"]
    bars = materialize(bars)
    mentions = (
        enriched.withColumn("company_alias", F.explode(mentioned_from_flags(enriched)))
        .withColumn("trade_date", F.col("feed_day"))
        .withColumnRenamed("feed_day", "rss_date")
    )
    with_news = join_summary(
        mentions,
        bars.join(aliases.withColumnRenamed("ticker", "company"), "company"),
        join_keys,
    )
    without_news = bars.join(
        join_tickers(mentions.select(join_keys).distinct(), aliases),
        BAR_KEY,
        "left_anti",
    )
    return without_news.unionByName(
        with_news.drop("company_alias"), allowMissingColumns=True
    )


def aggregate_company_days(joined: DataFrame) -> DataFrame:
    """Aggregate the joined table to one row per bar, with its article count and mean sentiment."""
    return joined.groupBy(*BAR_KEY).agg(
        *(F.any_value(price).alias(price) for price in schemas.PRICES),
        F.avg("sentiment").alias("mean_sentiment"),
        # Every joined article has a date, so counting dates avoids reading the text columns.
        F.count("rss_date").alias("mention_count"),
    )


def select_media_aggregates(company_days: DataFrame) -> DataFrame:
    """Select the media metrics of the `aggregate_company_days` rows that have at least one article."""
    return company_days.filter(F.col("mention_count") > 0).select(
        *BAR_KEY, "mean_sentiment", "mention_count"
    )


def join_financial_and_media(financial: DataFrame, media: DataFrame) -> DataFrame:
    """Build the analysis table from the company-days that have both prices and mentions."""
    return financial.join(media, BAR_KEY)


def roll_forward_to_next_session(
    daily_media: DataFrame, spreads: DataFrame
) -> DataFrame:
    """Attribute each day's mentions to the company's first trading day on or after that day."""
    news = daily_media.select(
        "company", F.col("feed_day").alias("day"), "mention_count", "sentiment_sum"
    )
    session = F.struct("trade_date", "close_open_difference").alias("session")
    sessions = spreads.select("company", F.col("trade_date").alias("day"), session)
    timeline = news.unionByName(sessions, allowMissingColumns=True)
    backfill_window = Window.partitionBy("company").orderBy(F.desc("day"))
    backfilled = timeline.withColumn("session", F.min("session").over(backfill_window))
    carried_count = F.when(
        F.col("day") < F.col("session.trade_date"), F.col("mention_count")
    ).otherwise(0)
    return (
        backfilled.filter(F.isnotnull("session") & F.isnotnull("mention_count"))
        .groupBy("company", F.col("session.trade_date").alias("trade_date"))
        .agg(
            F.sum("mention_count").alias("mention_count"),
            F.sum(carried_count).alias("carried_count"),
            (F.sum("sentiment_sum") / F.sum("mention_count")).alias("mean_sentiment"),
            F.max("session.close_open_difference").alias("close_open_difference"),
        )
    )


def add_price_reactions(
    events: DataFrame,
    ticks: DataFrame,
    window_duration: dt.timedelta = dt.timedelta(minutes=30),
    utc_offset: dt.timedelta = dt.timedelta(hours=1),
) -> DataFrame:
    """Add the company's last close within `window_duration` before and after each event's `published_at`.

    This is an as-of join. Each event produces two probe timestamps. A probe is sorted with the ticks
    of its own time slot and of the previous slot, and takes the latest tick at or before it. Probes fall
    on whole seconds, so only the last tick of each second is shuffled, which bounds the size of a slot
    regardless of tick volume. `utc_offset` is how far the tick clock is ahead of UTC.
    """
    events = materialize(events)
    event_time = F.col("published_at") + F.lit(utc_offset)
    probes = events.withColumn(
        "time", F.explode(F.array(event_time, event_time + F.lit(window_duration)))
    )
    current_slot = time_slot(F.col("time"), window_duration)
    probes = probes.withColumn(
        "slot", F.explode(F.array(current_slot, current_slot - 1))
    )

    valid_ticks = ticks.filter(F.col("close_price") > 0).select(
        "company", F.col("tick_time").alias("time"), "close_price"
    )
    # Buckets are right-closed: a tick exactly on a second boundary belongs to the second that ends there.
    second_bucket = floor_divide(epoch_micros(F.col("time")) - 1, 1_000_000)
    closes = (
        valid_ticks.withColumn("slot", current_slot)
        .groupBy("company", "slot", second_bucket)
        .agg(F.max(F.struct("time", "close_price")).alias("tick"))
        .select("company", "slot", "tick.time", "tick")
    )
    slot_window = Window.partitionBy("company", "slot").orderBy("time")
    forward_filled = probes.unionByName(closes, allowMissingColumns=True).withColumn(
        "tick", F.max("tick").over(slot_window)
    )
    is_recent = F.col("tick.time") > F.col("time") - F.lit(window_duration)

    def get_last_price(is_probe: Column) -> Column:
        return F.max_by(
            "tick.close_price", F.when(is_probe & is_recent, F.col("tick.time"))
        )

    return (
        forward_filled.filter(F.isnotnull("published_at"))
        .groupBy(*events.columns)
        .agg(
            get_last_price(F.col("time") == event_time).alias("price_before"),
            get_last_price(F.col("time") > event_time).alias("price_after"),
        )
        .withColumn("price_change", F.col("price_after") - F.col("price_before"))
    )
