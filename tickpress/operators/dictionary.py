"""Data quality checks for the company dictionary and its matching rules."""

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickpress.functions.expressions import nested_literal, quoted
from tickpress.functions.text import clean_html
from tickpress.operators.articles import clean_descriptions, with_article_id
from tickpress.operators.mentions import (
    CompanyMatcher,
    flag_column_name,
    get_flagged_aliases,
)


def find_dictionary_issues(
    matcher: CompanyMatcher, aliases: DataFrame, ticks: DataFrame, items: DataFrame
) -> DataFrame:
    """Find tickers and aliases that the jobs would silently miss, returning one row per `problem` and `subject`."""
    sources = {
        "pattern": matcher.patterns.select("company_alias"),
        "alias": aliases.select("company_alias"),
        "ticker": aliases.select("ticker"),
        "prices": ticks.select("company").dropna(),
        "news": matcher.tag(clean_descriptions(items))
        .select(F.explode_outer("mentioned").alias("alias"))
        .dropna(),
    }
    occurrences = functools.reduce(
        DataFrame.union,
        (
            df.toDF("subject").withColumn("place", F.lit(source))
            for source, df in sources.items()
        ),
    )
    counts = occurrences.groupBy("subject").agg(
        *(F.count_if(F.col("place") == source).alias(source) for source in sources)
    )
    in_patterns, in_aliases, in_tickers, in_prices, in_news = (
        F.col(source) > 0 for source in sources
    )
    checks = {
        "bad_alias": (in_patterns | in_aliases)
        & ~F.col("subject").rlike(r"^[A-Za-z0-9_]+\z"),
        "alias_without_pattern": in_aliases & ~in_patterns,
        "pattern_without_ticker": in_patterns & ~in_aliases,
        "shared_alias": F.col("alias") > 1,
        "ticker_without_alias": in_prices & ~in_tickers,
        "ticker_without_prices": in_tickers & ~in_prices,
        "never_mentioned": in_patterns & ~in_news,
    }
    issues = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    return counts.select(F.explode(issues).alias("problem"), "subject")


def audit_mention_rules(items: DataFrame, matcher: CompanyMatcher) -> DataFrame:
    """Count the articles that match each alias as a substring, as a whole word, and only in the title."""
    articles = with_article_id(items).withColumn("title", clean_html(F.col("title")))
    tagged = matcher.tag(matcher.tag(articles), "title", "in_title")
    tagged = CompanyMatcher(matcher.patterns, whole_words=True).tag(
        tagged, output="as_word"
    )
    matches = tagged.withColumn(
        "company_alias", F.explode(F.array_union("mentioned", "in_title"))
    )
    in_text = F.array_contains("mentioned", F.col("company_alias"))
    is_whole_word = F.array_contains("as_word", F.col("company_alias"))
    conditions = {
        "substring_count": in_text,
        "whole_word_count": in_text & is_whole_word,
        "title_only_count": ~in_text,
    }
    counts = (
        matches.select(
            "article_id",
            "company_alias",
            *(condition.alias(name) for name, condition in conditions.items()),
        )
        .distinct()
        .groupBy("company_alias")
        .agg(*(F.count_if(name).alias(name) for name in conditions))
    )
    return (
        matcher.patterns.select("company_alias")
        .join(counts, "company_alias", "left")
        .fillna(0)
    )


def count_flags(enriched: DataFrame) -> DataFrame:
    """Count flagged and unflagged articles for each flag column in the enriched table."""
    aliases = get_flagged_aliases(enriched)
    flag_counts = F.expr(
        f"array({', '.join(f'count_if({quoted(flag_column_name(alias))} = 1)' for alias in aliases)})"
    )
    totals = enriched.agg(
        F.count("*").alias("articles"),
        flag_counts.cast("array<bigint>").alias("flagged_count"),
    )
    labels = {
        "company_alias": aliases,
        "flag_column": [flag_column_name(alias) for alias in aliases],
    }
    labeled_totals = totals.withColumns(
        {
            column: nested_literal(values, "array<string>")
            for column, values in labels.items()
        }
    )
    unpivoted = labeled_totals.select(
        "articles", F.inline(F.arrays_zip(*labels, "flagged_count"))
    )
    return unpivoted.withColumn(
        "unflagged_count", F.col("articles") - F.col("flagged_count")
    ).drop("articles")
