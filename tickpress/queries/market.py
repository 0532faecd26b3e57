"""Queries that combine price data with news coverage."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpress.functions.expressions import sql_string_literal
from tickpress.functions.times import timestamp_ntz_literal, parse_day, publication_time
from tickpress.operators import analysis, backtest, coverage, market_news
from tickpress.operators.bars import BAR_KEY
from tickpress.operators.correlations import compute_move_correlations
from tickpress.operators.dictionary import count_flags
from tickpress.operators.mentions import CompanyMatcher, filter_tracked_companies
from tickpress.operators.peers import add_shared_article_counts
from tickpress.operators.shaping import with_pushdown_barrier
from tickpress.plans import market as jobs
from tickpress.plans.articles import write_enriched
from tickpress.plans.chains import MarketTables, onboard_tickers
from tickpress.plans.landing import open_history_table
from tickpress.plans.loaders import read_watermarks
from tickpress.plans.rebuild import rebuild_tables
from tickpress.queries.inputs import InputTables
from tickpress.schemas import PRICES
from tickpress.session import materialize
from tickpress.sinks.tables import FolderTable


def join_bars_with_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the enriched and joined tables and return each daily bar with that day's articles.

    A bar is repeated for every article that mentions its company, so do not sum prices over this result.
    A bar without news has one row, with null article columns.
    """
    data = InputTables(spark, data_dir)
    enriched = write_enriched(
        data.table("rss_items"),
        data.matcher,
        data.lexicon.score_words,
        data.output("enriched"),
    )
    joined = jobs.write_joined(
        data.ticks, enriched.read(), data.aliases, data.output("joined")
    )
    article_columns = (
        "title",
        "link",
        "description",
        "pub_date",
        "sentiment",
        "channel_code",
        "rss_date",
    )
    return joined.read().select(*BAR_KEY, *PRICES, *article_columns)


def media_daily_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the media aggregate table: mention count and sentiment per company and trading day.

    This is the news side of the analysis join. News on days without a bar is excluded; use
    `next_session_media` to include it.
    """
    data = InputTables(spark, data_dir)
    return jobs.write_media_from_items(
        data.items, data.ticks, data.rules, data.output("media")
    ).read()


def media_market_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both aggregate tables and join price spreads with media coverage by company and day.

    The result feeds the ranking, scatter and box charts. It includes only days with both a bar and a
    mention.
    """
    data = InputTables(spark, data_dir)
    jobs.write_financial_from_ticks(data.ticks, data.output("financial"))
    jobs.write_media_from_items(
        data.items, data.ticks, data.rules, data.output("media")
    )
    return jobs.read_analysis(spark, data.output("financial"), data.output("media"))


def refresh_media_aggregates(
    spark: SparkSession, data_dir: str, new_from: str = "2024-01-24"
) -> DataFrame:
    """Refresh the media table with items fetched at or after `new_from` and return the old and new counts.

    Only days with new items are recomputed, and articles that were already counted are not
    double-counted.
    """
    data = InputTables(spark, data_dir)
    is_new = F.col("fetched_at") >= timestamp_ntz_literal(new_from)
    media_table = jobs.write_media_from_items(
        data.items.filter(~is_new), data.ticks, data.rules, data.output("media")
    )
    previous_counts = materialize(
        media_table.read().select(
            *BAR_KEY, F.col("mention_count").alias("previous_count")
        )
    )
    jobs.refresh_media(
        data.items.filter(is_new),
        data.items,
        data.ticks,
        data.rules,
        data.output("media"),
    )
    return (
        media_table.read()
        .join(previous_counts, BAR_KEY, "left")
        .fillna({"previous_count": 0})
    )


def rebuild_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full batch pipeline, including landing files, and return the analysis table.

    Landed ticks are merged into the history, articles are enriched, and the two are joined and aggregated.
    Each stage persists its table, so the pipeline can resume from any stage.
    """
    data = InputTables(spark, data_dir)
    return rebuild_tables(
        data.landing_files,
        data.ticks,
        data.table("rss_items"),
        data.rules,
        data.output("tables"),
        "full",
    )


def follow_new_tickers(
    spark: SparkSession, data_dir: str, run_date: str = "2024-02-02"
) -> DataFrame:
    """Build the catalog tables for tickers with a watermark, onboard the rest, and return a summary per ticker.

    Onboarding backfills four weeks of prices, flags mentions in the stored articles, and writes aggregates and
    watermarks. The tables are created in a new, dedicated database.
    """
    data = InputTables(spark, data_dir)
    database = f"tickpress_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {database} LOCATION {sql_string_literal(data.output('catalog'))}"
    )
    tables = MarketTables(
        *(f"{database}.{name}" for name in ("enriched", "joined", "media", "financial"))
    )
    state = data.state()
    history_table = open_history_table(spark, data.output("history"))

    def get_patterns(aliases: DataFrame) -> DataFrame:
        return data.table("company_patterns").join(
            aliases, "company_alias", "left_semi"
        )

    existing_aliases = data.aliases.join(
        data.table("load_marks"), F.col("ticker") == F.col("company"), "left_semi"
    )
    history_table.overwrite(data.ticks)
    matcher = CompanyMatcher(get_patterns(existing_aliases))
    enriched = write_enriched(
        data.table("rss_items"), matcher, data.lexicon.score_words, tables.enriched
    )
    joined = jobs.write_joined(
        data.ticks, enriched.read(), existing_aliases, tables.joined
    )
    jobs.write_aggregates(joined.read(), tables.media, tables.financial)

    patterns = get_patterns(data.aliases)
    quotes = data.table("quote_polls")
    landing_dir = data.output("landing")
    added_tickers = onboard_tickers(
        patterns,
        data.aliases,
        quotes,
        run_date,
        state,
        landing_dir,
        history_table.path,
        tables,
    )

    bar_aggs = [
        F.count("*").alias("bar_days"),
        F.avg("high_min_difference").alias("mean_range"),
    ]
    total_mentions = F.sum("mention_count").alias("mention_count")
    return (
        data.aliases.withColumn("company", F.col("ticker"))
        .join(count_flags(enriched.read()), "company_alias", "left")
        .join(added_tickers.withColumn("outcome", F.lit("added")), "company", "left")
        .join(read_watermarks(spark, state), "company", "left")
        .join(
            spark.table(tables.financial).groupBy("company").agg(*bar_aggs),
            "company",
            "left",
        )
        .join(
            spark.table(tables.media).groupBy("company").agg(total_mentions),
            "company",
            "left",
        )
        .fillna(
            {"outcome": "kept", "flagged_count": 0, "bar_days": 0, "mention_count": 0}
        )
        .select(
            "ticker",
            "outcome",
            "last_time",
            "flagged_count",
            "bar_days",
            "mean_range",
            "mention_count",
        )
    )


def mention_ranking_for_day(
    spark: SparkSession, data_dir: str, day: str = "2024-01-09"
) -> DataFrame:
    """Rank companies by ascending mention count for one trading day, including their sentiment.

    The order matches the bar chart. Only that day's ticks and articles are read.
    """
    day_df = (
        InputTables(spark, data_dir)
        .analysis()
        .filter(F.col("trade_date") == parse_day(day))
    )
    return analysis.rank_by_mentions(day_df).drop("trade_date")


def top_mentioned_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most mentioned companies per trading day, with their share of mentions and price move.

    The share is relative to all of that day's mentions, not just those of the top three.
    """
    return analysis.get_top_mentioned(InputTables(spark, data_dir).analysis())


def media_price_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the data points for both scatter plots and return the correlation for each.

    One plot compares mention count with the daily price range, the other mean sentiment with the daily
    price move. All companies are pooled.
    """
    data = InputTables(spark, data_dir)
    points_table = FolderTable(spark, data.output("points"))
    points_table.overwrite(analysis.scatter_points(data.analysis()))
    return analysis.scatter_summary(points_table.read())


def sample_scatter_points(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Return a reproducible stratified sample of ten days per company, small enough to plot.

    Days are sampled uniformly within each company. `weight` is the number of days that each sampled row
    represents.
    """
    return analysis.sample_stratified(
        InputTables(spark, data_dir).analysis(), seed=seed
    )


def price_stability_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of each company's daily price move to compare price stability.

    Quartiles are exact and cover only days with mentions. Whiskers extend to the most extreme move within
    1.5 interquartile ranges of the box.
    """
    return analysis.compute_box_plot_stats(InputTables(spark, data_dir).analysis())


def price_box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a company's price move was a box plot outlier, with that day's media metrics.

    These are the points beyond the whiskers of `price_stability_box_summary`, and a good starting point
    for reviewing the news.
    """
    return analysis.box_outliers(InputTables(spark, data_dir).analysis())


def busy_versus_quiet_news_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each tracked company's price volatility on high-coverage and low-coverage days.

    A day is busy if its mention count exceeds the company's mean. Unlike in the analysis table, days
    with no mentions are included.
    """
    data = InputTables(spark, data_dir)
    return analysis.compare_volatility_by_coverage(
        data.followed_spreads(), data.dated_media()
    )


def sentiment_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lead-lag correlation between sentiment and prices at lags of up to three trading days.

    Returns one row per company and lag. A positive lag means that the news precedes the price move.
    """
    data = InputTables(spark, data_dir)
    return analysis.compute_lead_lag_correlation(
        data.followed_spreads(), data.dated_media()
    )


def backtest_sentiment_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest trading on each day's news sentiment in the next session against an always-long benchmark.

    Articles that arrived after their feed day are excluded to avoid look-ahead bias. Transaction costs are ignored.
    """
    data = InputTables(spark, data_dir)
    signals = data.rules.dated_media(
        backtest.filter_point_in_time_items(data.items), jobs.FIRST_TRADE_DATE
    )
    return backtest.compute_backtest_performance(
        backtest.build_sentiment_positions(signals, data.followed_spreads())
    )


def next_session_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate mentions and sentiment per trading day, rolling weekend and holiday news forward to the next one.

    A join on date drops this news, even though the next session reacts to it. `carried_count` is the
    number of mentions rolled forward.
    """
    data = InputTables(spark, data_dir)
    return market_news.roll_forward_to_next_session(
        data.rules.daily_media(data.items), data.followed_spreads(since=None)
    )


def mention_spike_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns relative to the median tracked company around mention spikes, grouped by sentiment.

    This is an event study with one row per sentiment class and trading day offset. A spike on a non-trading
    day is assigned to the next session.
    """
    data = InputTables(spark, data_dir)
    spreads = materialize(data.followed_spreads(since=None))
    spikes = coverage.detect_mention_spikes(
        data.rules.daily_media(data.items), data.first_feed_day()
    )
    spikes = spikes.withColumn(
        "sentiment_sum", F.col("mean_sentiment") * F.col("mention_count")
    )
    return analysis.compute_event_returns(
        spreads, market_news.roll_forward_to_next_session(spikes, spreads)
    )


def article_price_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure a company's price change in the 30 minutes after an article about it was published.

    Returns one row per company and publication time. A price is null if its 30-minute window has no ticks,
    for example outside trading hours.
    """
    data = InputTables(spark, data_dir)
    timestamped_items = with_pushdown_barrier(
        data.items, "published_at", publication_time(F.col("pub_date"))
    )
    media = data.rules.media_by(
        timestamped_items.filter(F.isnotnull("published_at")), "published_at"
    )
    events = media.select(
        "company",
        "published_at",
        F.col("mention_count").alias("article_count"),
        "mean_sentiment",
    )
    return market_news.add_price_reactions(
        events, filter_tracked_companies(data.ticks, data.aliases)
    )


def price_move_correlation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price move correlation and co-mention count for each pair of tracked companies.

    A pair needs at least five common days with prices. The result shows whether companies that are
    mentioned together also move together.
    """
    data = InputTables(spark, data_dir)
    return add_shared_article_counts(
        compute_move_correlations(data.followed_spreads()),
        data.mentioning(),
        data.aliases,
    )
