"""Article-level, channel and company dictionary queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpress.functions.times import timestamp_ntz_literal
from tickpress.operators import articles, channels, dictionary
from tickpress.operators.mentions import (
    CompanyMatcher,
    join_tickers,
    mentioned_from_flags,
)
from tickpress.operators.vocabulary import find_unscored_words
from tickpress.plans import articles as jobs
from tickpress.queries.inputs import InputTables

_PLACE = ("link", "channel_code", "feed_day")


def clean_article_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's description as plain text, with its fetch count.

    This text is the input to company matching and sentiment scoring. Deduplication runs before
    cleaning, so copies with different markup remain separate rows.
    """
    cleaned_df = articles.clean_descriptions(
        articles.deduplicate_raw_articles(
            InputTables(spark, data_dir).table("rss_items")
        )
    )
    return cleaned_df.select(
        *_PLACE, F.col("description").alias("clean_text"), "copies"
    )


def article_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's mean word polarity, with its total and scored word counts.

    The counts distinguish neutral text from text with no lexicon matches, since both score 0.
    """
    inputs = InputTables(spark, data_dir)
    scored_df = inputs.lexicon.score_words(articles.with_article_id(inputs.items))
    return articles.deduplicate_by_article_id(
        scored_df, *_PLACE, "word_count", "scored_count", "sentiment"
    ).drop("article_id")


def rule_based_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each article's polarity, accounting for negation, intensifiers, exclamation marks and emoticons.

    Unlike `article_sentiment`, this scores "not good" as mildly negative. The rules are defined in
    `tickpress.functions.phrases`; intensifiers and emoticons come from two lookup tables.
    """
    inputs = InputTables(spark, data_dir)
    scored_df = inputs.phrase_scorer(articles.with_article_id(inputs.items))
    return articles.deduplicate_by_article_id(
        scored_df, *_PLACE, "phrase_count", "negated_count", "sentiment"
    ).drop("article_id")


def article_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per article and mentioned ticker, for dictionaries too large for flag columns.

    Company names are matched against the cleaned description, not the title. Tickers that share an
    alias each get a row.
    """
    inputs = InputTables(spark, data_dir)
    mentions_df = join_tickers(
        articles.extract_alias_mentions(inputs.mentioning(), "title", *_PLACE),
        inputs.aliases,
    )
    return mentions_df.select("company", "company_alias", "title", *_PLACE)


def article_publish_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse publication dates into UTC timestamps and compute each article's ingestion delay.

    Returns one row per link and raw date string. Dates that are neither RFC 822 nor ISO 8601 with a
    time zone produce nulls.
    """
    return articles.compute_publish_delays(
        InputTables(spark, data_dir).table("rss_items")
    )


def approx_unscored_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent out-of-vocabulary words as candidates for the lexicon.

    A word is frequent if it accounts for at least 0.1% of out-of-vocabulary occurrences. Approximate
    counts would suffice, but partial aggregation within each task makes exact counts just as cheap.
    """
    inputs = InputTables(spark, data_dir)
    cleaned_df = articles.clean_descriptions(
        articles.deduplicate_raw_articles(inputs.table("rss_items"))
    )
    return find_unscored_words(
        cleaned_df, inputs.table("sentiment_lexicon")
    ).withColumnRenamed("count", "approx_count")


def enrich_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the enriched table and return it with its flag columns collapsed into a list of aliases.

    The table holds deduplicated, cleaned and scored articles with a 0/1 flag column per company. It is
    partitioned by day and channel, and is the input to the downstream join.
    """
    inputs = InputTables(spark, data_dir)
    enriched_df = _write_enriched(
        inputs, inputs.table("rss_items"), inputs.matcher
    ).read()
    return articles.select_enriched_columns(
        enriched_df,
        [F.array_join(mentioned_from_flags(enriched_df), ",").alias("mentioned")],
    )


def enrich_articles_for_day(
    spark: SparkSession, data_dir: str, day: str = "2024-02-02"
) -> DataFrame:
    """Replay the daily run for `day` against the table as of noon that day, and summarise the result.

    The run refreshes only that day's partitions. The summary covers the whole table, with one row per
    day and channel.
    """
    inputs = InputTables(spark, data_dir)
    items = inputs.table("rss_items")
    path = _write_enriched(
        inputs,
        items.filter(F.col("fetched_at") < timestamp_ntz_literal(f"{day} 12:00:00")),
        inputs.matcher,
    ).path
    enriched_df = jobs.write_enriched_day(
        items, inputs.matcher, inputs.lexicon.score_words, path, day
    ).read()
    return enriched_df.groupBy("feed_day", "channel_code").agg(
        F.count("*").alias("article_count"),
        F.sum(F.array_size(mentioned_from_flags(enriched_df))).alias("mention_total"),
        F.avg("sentiment").alias("mean_sentiment"),
    )


def reflag_after_dictionary_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich using the patterns that have a ticker, backfill the remaining flags, and count each flag.

    This is how new companies are backfilled into historical articles: only their patterns are matched
    against the stored clean text, and nothing else is recomputed.
    """
    inputs = InputTables(spark, data_dir)
    patterns_df = inputs.table("company_patterns")
    initial_matcher = CompanyMatcher(
        patterns_df.join(inputs.aliases, "company_alias", "left_semi")
    )
    table = _write_enriched(inputs, inputs.table("rss_items"), initial_matcher)
    added_aliases = jobs.add_missing_flags(patterns_df, table.path)
    outcome = (
        F.when(F.col("company_alias").isin(added_aliases), "added")
        .otherwise("kept")
        .alias("outcome")
    )
    flag_counts_df = dictionary.count_flags(table.read())
    return flag_counts_df.select(
        "company_alias", "flag_column", outcome, "flagged_count", "unflagged_count"
    )


def upsert_latest_articles(
    spark: SparkSession, data_dir: str, second_load_from: str = "2024-01-20"
) -> DataFrame:
    """Upsert the items in two batches and return the resulting table, with the latest version per link.

    Feeds deliver duplicates and edits under the same link. The most recently fetched version is kept,
    regardless of how the items are split into batches.
    """
    inputs = InputTables(spark, data_dir)
    items = inputs.table("rss_items")
    is_first_batch = F.col("fetched_at") < timestamp_ntz_literal(second_load_from)
    jobs.upsert_articles(
        items.filter(is_first_batch),
        inputs.output("current"),
        inputs.output("quarantine"),
    )
    return jobs.upsert_articles(
        items.filter(~is_first_batch),
        inputs.output("current"),
        inputs.output("quarantine"),
    )


def validate_company_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the dictionary for internal consistency and against the price history and the articles.

    A misspelt alias or a pattern that never matches raises no error in the jobs; the company is
    silently missing from the output. Returns one row per issue.
    """
    inputs = InputTables(spark, data_dir)
    return dictionary.find_dictionary_issues(
        inputs.matcher, inputs.aliases, inputs.ticks, inputs.items
    )


def mention_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count substring, whole-word and title-only matches for each alias.

    A large gap between substring and whole-word counts means the name also matches inside ordinary
    words, so its pattern should be tightened.
    """
    inputs = InputTables(spark, data_dir)
    return dictionary.audit_mention_rules(inputs.items, inputs.matcher)


def channel_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one record per channel code in the feed list, and report rejected lines.

    Many feeds share a code, so joining the raw list to articles would duplicate rows. This table is
    unique on the join key.
    """
    inputs = InputTables(spark, data_dir)
    return jobs.write_channels(
        inputs.table("feed_lines"), inputs.output("channels"), inputs.output("rejects")
    ).read()


def channel_activity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each channel's status (active, silent or unlisted) and how many duplicates it delivers.

    A silent channel suggests a broken feed URL; an unlisted one suggests an outdated feed list.
    """
    inputs = InputTables(spark, data_dir)
    return channels.summarize_channel_activity(
        inputs.items, channels.build_channel_dimension(inputs.table("feed_lines"))
    )


def _write_enriched(inputs: InputTables, items: DataFrame, matcher: CompanyMatcher):
    return jobs.write_enriched(
        items, matcher, inputs.lexicon.score_words, inputs.output("enriched")
    )
