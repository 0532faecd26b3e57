"""Article jobs: build and maintain the enriched table, current article versions and channel dimension."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpress import schemas
from tickpress.functions.expressions import quoted
from tickpress.functions.times import parse_day
from tickpress.operators.articles import (
    to_link_versions,
    enrich_articles,
    select_enriched_columns,
    get_latest_versions,
)
from tickpress.operators.channels import (
    build_channel_dimension,
    find_rejected_feed_lines,
)
from tickpress.operators.mentions import (
    CompanyMatcher,
    build_flag_columns,
    flag_column_name,
    get_flagged_aliases,
)
from tickpress.operators.sentiment import Scorer
from tickpress.session import materialize
from tickpress.sinks.partitions import collect_partition_values
from tickpress.sinks.tables import FolderTable, Table, open_table
from tickpress.sources.tables import require_columns

ENRICHED_PARTITIONS = ("feed_day", "channel_code")


def open_enriched_table(spark: SparkSession, location: str) -> Table:
    """Open the enriched article table, partitioned by feed day and channel."""
    return open_table(spark, location, ENRICHED_PARTITIONS)


def write_enriched(
    items: DataFrame, matcher: CompanyMatcher, scorer: Scorer, output: str
) -> Table:
    """Enrich the articles in `items` and overwrite the enriched table with them."""
    require_columns(items, schemas.ARTICLES, "the feed items")
    table = open_enriched_table(items.sparkSession, output)
    table.overwrite(enrich_articles(items, matcher, scorer))
    return table


def write_enriched_day(
    items: DataFrame,
    matcher: CompanyMatcher,
    scorer: Scorer,
    output: str,
    day: dt.date | str | None = None,
) -> Table:
    """Overwrite one feed day of the enriched table (today by default), leaving other days unchanged."""
    day = dt.date.today() if day is None else parse_day(day)
    require_columns(items, schemas.ARTICLES, "the feed items")
    table = open_enriched_table(items.sparkSession, output)
    articles = enrich_articles(items.filter(F.col("feed_day") == day), matcher, scorer)
    table.prepare_update()
    if table.exists() and table.columns() != articles.columns:
        raise ValueError(
            f"{output} was written under another dictionary; add the new flags or rebuild it first."
        )
    table.replace_day(articles, day)
    return table


def add_missing_flags(
    patterns: DataFrame, location: str, whole_words: bool = False
) -> list[str]:
    """Add a flag column to the enriched table for each alias that lacks one, and return those aliases.

    Only the new patterns are matched against the stored clean text. Nothing else is recomputed,
    and the existing table stays readable until the new rows are fully written.
    """
    table = open_enriched_table(patterns.sparkSession, location)
    table.prepare_update()
    stored_articles = table.read()
    existing_aliases = get_flagged_aliases(stored_articles)
    matcher = CompanyMatcher(
        patterns.filter(~F.col("company_alias").isin(existing_aliases)), whole_words
    )
    new_aliases = matcher.aliases()
    if new_aliases:
        aliases = sorted([*existing_aliases, *new_aliases])
        flags = dict(zip(aliases, build_flag_columns(aliases))) | {
            alias: quoted(flag_column_name(alias)) for alias in existing_aliases
        }
        table.rewrite(
            select_enriched_columns(matcher.tag(stored_articles), list(flags.values()))
        )
    return new_aliases


def upsert_articles(items: DataFrame, path: str, quarantine_path: str) -> DataFrame:
    """Upsert a batch of items into the current-version table at `path`, and return that table.

    Batches may arrive out of order or be replayed. Items without a link go to `quarantine_path`. The table is
    partitioned by the day each link was first fetched. Edits mostly affect recent articles, so a batch
    rewrites only a few partitions and reads just the link column from the rest.
    """
    spark = items.sparkSession
    null_link_items = (
        items.filter(F.isnull("link"))
        .groupBy(*items.columns)
        .agg(F.count("*").alias("copies"))
    )
    FolderTable(spark, quarantine_path).append_missing(null_link_items, items.columns)

    def build_current_rows(versions: DataFrame) -> DataFrame:
        return get_latest_versions(versions).withColumn(
            "first_day", F.col("first_fetched_at").cast("date")
        )

    table = FolderTable(spark, path, ("first_day",))
    incoming = to_link_versions(items)
    table.prepare_update()
    if table.exists():
        links = materialize(incoming.select("link").distinct())
        old_days = collect_partition_values(
            table.read().join(links, "link", "left_semi"), "first_day"
        )
        matched = (
            table.read_partitions(old_days)
            .join(links, "link", "left_semi")
            .drop("first_day")
        )
        changed = materialize(build_current_rows(matched.unionByName(incoming)))
        new_days = collect_partition_values(changed, "first_day")
        unchanged = table.read_partitions(old_days | new_days).join(
            links, "link", "left_anti"
        )
        table.rewrite(unchanged.unionByName(changed), vacated=old_days - new_days)
    else:
        table.overwrite(build_current_rows(incoming))
    return table.read().drop("first_day")


def write_channels(lines: DataFrame, output: str, rejects_location: str) -> Table:
    """Overwrite the channel dimension, and write rejected feed list lines to `rejects_location`."""
    table = open_table(lines.sparkSession, output)
    table.overwrite(build_channel_dimension(lines))
    open_table(lines.sparkSession, rejects_location).overwrite(
        find_rejected_feed_lines(lines)
    )
    return table
