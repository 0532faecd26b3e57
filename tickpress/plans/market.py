"""Market jobs: build the joined table, the two aggregate tables, and the analysis derived from them."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpress.functions.expressions import isin_null_safe
from tickpress.operators.bars import build_daily_bars, add_price_spreads
from tickpress.operators.market_news import (
    NewsRules,
    join_articles_to_bars,
    aggregate_company_days,
    select_media_aggregates,
    join_financial_and_media,
)
from tickpress.session import cached, materialize, small_file_read_settings
from tickpress.sinks.partitions import collect_partition_values
from tickpress.sinks.tables import Table, open_table

# Default first trade date of the joined and aggregate tables.
FIRST_TRADE_DATE = dt.date(2024, 1, 8)


def open_joined_table(spark: SparkSession, location: str) -> Table:
    """Open the joined table, partitioned by copies of date and company so the data files keep both columns."""
    return open_table(
        spark,
        location,
        ["partition_by_date", "partition_by_company"],
        small_partitions=True,
    )


def open_aggregate_table(spark: SparkSession, location: str) -> Table:
    """Open the media or financial aggregate table, partitioned by trade date."""
    return open_table(spark, location, ["trade_date"])


def write_joined(
    ticks: DataFrame,
    enriched: DataFrame,
    aliases: DataFrame,
    output: str,
    since: dt.date = FIRST_TRADE_DATE,
    pool_newsless: bool = False,
) -> Table:
    """Overwrite the joined table with daily bars from `since` onward, joined to same-day articles.

    Each bar without articles produces a single-row file. With thousands of companies, set `pool_newsless`
    to avoid small files by writing those bars together under a null `partition_by_company`.
    """
    table = open_joined_table(ticks.sparkSession, output)
    articles = enriched.filter(F.col("feed_day") >= since)
    with small_file_read_settings(ticks.sparkSession):
        table.overwrite(
            _build_joined_rows(
                build_daily_bars(ticks, since), articles, aliases, pool_newsless
            )
        )
    return table


def write_joined_days(
    ticks: DataFrame,
    enriched: DataFrame,
    aliases: DataFrame,
    output: str,
    first_day: dt.date,
    last: dt.date,
    pool_newsless: bool = False,
) -> Table:
    """Overwrite the joined table from `first_day` to `last`, inclusive. No other day is read or written."""
    table = open_joined_table(ticks.sparkSession, output)
    bars = build_daily_bars(ticks.filter(F.col("trade_date").between(first_day, last)))
    articles = enriched.filter(F.col("feed_day").between(first_day, last))
    with cached(_build_joined_rows(bars, articles, aliases, pool_newsless)) as joined:
        if table.exists() and table.columns() != joined.columns:
            raise ValueError(
                f"{output} was written under another dictionary; rebuild it whole."
            )
        for day in (
            first_day + dt.timedelta(offset)
            for offset in range((last - first_day).days + 1)
        ):
            table.replace_day(joined.filter(F.col("trade_date") == day), day)
    return table


def write_aggregates(joined: DataFrame, media: str, financial: str) -> None:
    """Overwrite the media and financial aggregate tables with a single scan of the joined table."""
    with small_file_read_settings(joined.sparkSession):
        daily_aggregates = materialize(aggregate_company_days(joined))
    open_aggregate_table(joined.sparkSession, media).overwrite(
        select_media_aggregates(daily_aggregates)
    )
    open_aggregate_table(joined.sparkSession, financial).overwrite(
        add_price_spreads(daily_aggregates)
    )


def write_financial_from_ticks(
    ticks: DataFrame, output: str, since: dt.date = FIRST_TRADE_DATE
) -> Table:
    """Overwrite the financial aggregate table directly from ticks, for setups without a joined table."""
    table = open_aggregate_table(ticks.sparkSession, output)
    table.overwrite(add_price_spreads(build_daily_bars(ticks, since)))
    return table


def write_media_from_items(
    items: DataFrame,
    ticks: DataFrame,
    rules: NewsRules,
    output: str,
    since: dt.date = FIRST_TRADE_DATE,
) -> Table:
    """Overwrite the media aggregate table directly from feed items, for setups without a joined table."""
    table = open_aggregate_table(ticks.sparkSession, output)
    table.overwrite(rules.trading_day_media(items, ticks, since))
    return table


def refresh_media(
    new_items: DataFrame,
    all_items: DataFrame,
    ticks: DataFrame,
    rules: NewsRules,
    output: str,
    since: dt.date = FIRST_TRADE_DATE,
) -> Table:
    """Refresh the partitions of the media aggregate table affected by `new_items`.

    They are recomputed from `all_items`, which includes the new items, because incrementing the stored
    counts would double-count duplicate articles. Other partitions are neither read nor written.
    """
    affected_days = collect_partition_values(
        new_items.filter(F.col("feed_day") >= since), "feed_day"
    )
    items = all_items.filter(isin_null_safe(F.col("feed_day"), affected_days))
    ticks = ticks.filter(isin_null_safe(F.col("trade_date"), affected_days))
    table = open_aggregate_table(ticks.sparkSession, output)
    table.replace_partitions(rules.trading_day_media(items, ticks))
    return table


def read_analysis(spark: SparkSession, financial: str, media: str) -> DataFrame:
    """Join the stored financial and media aggregates into the analysis table."""
    return join_financial_and_media(
        open_aggregate_table(spark, financial).read(),
        open_aggregate_table(spark, media).read(),
    )


def _build_joined_rows(
    bars: DataFrame, enriched: DataFrame, aliases: DataFrame, pool_newsless: bool
) -> DataFrame:
    company = (
        F.when(F.isnotnull("rss_date"), F.col("company"))
        if pool_newsless
        else F.col("company")
    )
    partition_columns = {
        "partition_by_date": F.col("trade_date"),
        "partition_by_company": company,
    }
    return join_articles_to_bars(bars, enriched, aliases).withColumns(partition_columns)
