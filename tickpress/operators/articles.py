"""From raw feed items to articles: without repeats, cleaned, scored and tagged with companies."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickpress import schemas
from tickpress.functions.expressions import digest
from tickpress.functions.text import clean_html
from tickpress.functions.times import publication_time, seconds_between
from tickpress.operators.mentions import CompanyMatcher, build_flag_columns
from tickpress.operators.sentiment import Scorer
from tickpress.operators.shaping import with_pushdown_barrier

# Among versions of a link fetched at the same time, the greatest in these columns is current.
_VERSION_ORDER = ("description", "title", "pub_date", "channel_code", "feed_day")


def article_id() -> Column:
    """What the copies of a raw article share, whenever they were fetched."""
    return digest(*map(F.col, schemas.ARTICLES))


def clean_descriptions(items: DataFrame) -> DataFrame:
    """The rows with `description` as plain text."""
    return items.withColumn("description", clean_html(F.col("description")))


def deduplicate_raw_articles(items: DataFrame) -> DataFrame:
    """One row per raw article, with its number of `copies`. Copies in other markup stay apart."""
    return items.groupBy(*schemas.ARTICLES).agg(F.count("*").alias("copies"))


def with_article_id(items: DataFrame) -> DataFrame:
    """Cleaned items with their `article_id`, so that copies can be dropped after the text is."""
    return clean_descriptions(items.withColumn("article_id", article_id()))


def deduplicate_by_article_id(rows: DataFrame, *columns: str | Column) -> DataFrame:
    """One row of `columns` per article. The shuffle carries these and the id instead of the text."""
    slim = rows.select("article_id", *columns)
    # Copies have the same sentiment. Kept out of the key, it is not computed unless a later step uses it.
    return slim.dropDuplicates(
        [column for column in slim.columns if column != "sentiment"]
    )


def mentioning(items: DataFrame, matcher: CompanyMatcher) -> DataFrame:
    """The identified items that name a company, copies included, with the aliases in `mentioned`."""
    tagged = matcher.tag(
        items.withColumn("text", clean_html(F.col("description"))), "text"
    )
    naming = with_pushdown_barrier(tagged, "mentioned", F.col("mentioned")).filter(
        F.array_size("mentioned") > 0
    )
    return naming.withColumns(
        {"article_id": article_id(), "description": F.col("text")}
    ).drop("text")


def extract_alias_mentions(tagged: DataFrame, *columns: str | Column) -> DataFrame:
    """One row of `columns` per article and `company_alias` that it mentions."""
    articles = deduplicate_by_article_id(tagged, "mentioned", *columns)
    return articles.withColumn("company_alias", F.explode("mentioned")).drop(
        "mentioned"
    )


def enrich_articles(
    items: DataFrame, matcher: CompanyMatcher, scorer: Scorer
) -> DataFrame:
    """The rows of the enriched table: each article cleaned, scored and with a flag per alias."""
    scored = scorer(matcher.tag(clean_descriptions(deduplicate_raw_articles(items))))
    return select_enriched_columns(scored, build_flag_columns(matcher.aliases()))


def select_enriched_columns(articles: DataFrame, flags: Sequence[Column]) -> DataFrame:
    """The columns of the enriched table in their order, with `flags` ahead of the partition columns."""
    return articles.select(
        "title",
        "link",
        "description",
        "pub_date",
        "sentiment",
        *flags,
        "feed_day",
        "channel_code",
    )


def to_link_versions(items: DataFrame) -> DataFrame:
    """Each item with a link as a version of that link, first and last seen when it was fetched."""
    seen = dict.fromkeys(["first_fetched_at", "last_fetched_at"], F.col("fetched_at"))
    return items.filter(F.isnotnull("link")).withColumns(seen).drop("fetched_at")


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """One row per link: its most recently fetched version, and when it was first and last seen.

    The result can be fed in again with more versions, in any order and any number of times.
    """
    links = versions.groupBy("link").agg(
        F.max(F.struct("last_fetched_at", *_VERSION_ORDER)).alias("latest"),
        F.min("first_fetched_at").alias("first_fetched_at"),
    )
    content = (f"latest.{column}" for column in schemas.ARTICLES if column != "link")
    return links.select("link", *content, "first_fetched_at", "latest.last_fetched_at")


def compute_publish_delays(items: DataFrame) -> DataFrame:
    """Per link and publication date, that date in UTC and how long the item took to arrive."""
    firsts = items.groupBy("link", "pub_date").agg(
        F.min("fetched_at").alias("first_fetched_at")
    )
    published = publication_time(F.col("pub_date")).alias("published_at")
    delay = seconds_between(F.col("published_at"), F.col("first_fetched_at"))
    return firsts.select("link", "pub_date", published, "first_fetched_at").withColumn(
        "delay_seconds", delay
    )
