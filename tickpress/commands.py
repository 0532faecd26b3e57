"""CLI commands. Each command reads its inputs and runs a single job.

A function's parameters map to its command's options, which `tickpress.cli` documents and parses. The
`news` parameter groups the options that configure article processing.
"""

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpress import schemas
from tickpress.functions.times import timestamp_ntz_literal
from tickpress.models.direction import predict_direction
from tickpress.models.tone import make_tone_scorer
from tickpress.operators import analysis
from tickpress.operators.bars import compute_volatility_baselines
from tickpress.operators.market_news import NewsRules
from tickpress.operators.mentions import CompanyMatcher
from tickpress.operators.quotes import TICK_CLOCK_SHIFT
from tickpress.operators.sentiment import Lexicon, Scorer
from tickpress.plans import articles, chains, loaders, market, training
from tickpress.plans import landing as landing_jobs
from tickpress.plans.market import FIRST_TRADE_DATE
from tickpress.plans.messages import write_decoded
from tickpress.plans.rebuild import rebuild_tables
from tickpress.queries import catalogue
from tickpress.session import materialize, small_file_read_settings
from tickpress.sinks.tables import open_table, read_table_with_recovery
from tickpress.sources.config import read_dictionary, read_feed_lines, read_tickers
from tickpress.sources.landing import read_landing_folder, stream_landing_folder
from tickpress.sources.messages import MessageSink, MessageSource
from tickpress.sources.tables import read_table, stream_table
from tickpress.streaming import tables, windows
from tickpress.streaming.landing import (
    start_landing_ingestion,
    start_online_loader,
    start_tick_publisher,
)
from tickpress.streaming.running import Run, await_query_termination

COMMANDS: dict[str, Callable] = {}

_ITEMS_SCHEMA = schemas.TABLES["rss_items"]


def command(function: Callable) -> Callable:
    """Register a function as a CLI command under its name, with underscores replaced by hyphens."""
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@dataclass(frozen=True)
class NewsOptions:
    """Paths and settings for company matching and sentiment scoring."""

    patterns: str
    lexicon: str | None = None
    phrases: bool = False
    tone_model: str | None = None
    whole_words: bool = False

    def __post_init__(self):
        if bool(self.lexicon) == bool(self.tone_model):
            raise ValueError("Give either --lexicon or --tone-model.")

    def matcher(self, spark: SparkSession) -> CompanyMatcher:
        """Build a company matcher from the configured patterns."""
        return CompanyMatcher(
            read_dictionary(spark, self.patterns, "company_patterns"), self.whole_words
        )

    def scorer(self, spark: SparkSession) -> Scorer:
        """Return the tone model scorer if configured, otherwise the word- or phrase-level lexicon scorer."""
        if self.tone_model:
            return make_tone_scorer(
                PipelineModel.load(
                    training.get_latest_model_path(spark, self.tone_model)
                )
            )
        lexicon = Lexicon(read_dictionary(spark, self.lexicon, "sentiment_lexicon"))
        return lexicon.score_phrases if self.phrases else lexicon.score_words

    def rules(self, spark: SparkSession, aliases: str) -> NewsRules:
        """Build `NewsRules` from the matcher, the scorer and the ticker dictionary at `aliases`."""
        return NewsRules(
            self.matcher(spark),
            self.scorer(spark),
            read_dictionary(spark, aliases, "company_aliases"),
        )


@command
def query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> None:
    """Run a predefined query on a data directory and write or preview the result."""
    result_df = catalogue()[name](spark, data_dir)
    if output:
        open_table(spark, output).overwrite(result_df)
    else:
        _show_preview(result_df)


@command
def show(spark: SparkSession, table: str) -> None:
    """Print a table's schema and first rows."""
    _show_preview(open_table(spark, table).read())


@command
def load_increment(
    spark: SparkSession,
    quotes: str,
    state: str,
    landing: str,
    tickers: str | None = None,
    shift: dt.timedelta | None = TICK_CLOCK_SHIFT,
) -> None:
    """Write ticks newer than the saved watermarks to the landing folder and advance the watermarks."""
    if tickers:
        loaders.add_initial_watermarks(read_tickers(spark, tickers), state)
    loaders.load_increment(_load_quotes(spark, quotes, tickers), state, landing, shift)


@command
def import_marks(spark: SparkSession, marks: str, state: str) -> None:
    """Merge externally stored watermarks into the loader state."""
    loaders.save_marks(read_dictionary(spark, marks, "load_marks"), state)


@command
def advance_marks(
    spark: SparkSession,
    quotes: str,
    state: str,
    tickers: str | None = None,
    shift: dt.timedelta | None = TICK_CLOCK_SHIFT,
) -> None:
    """Advance the saved watermarks past the polled ticks without loading those ticks."""
    loaders.advance_watermarks(_load_quotes(spark, quotes, tickers), state, shift)


@command
def backfill(
    spark: SparkSession,
    quotes: str,
    state: str,
    landing: str,
    day: dt.date | None = None,
    days: int = loaders.BACKFILL_DAYS,
    tickers: str | None = None,
    shift: dt.timedelta | None = TICK_CLOCK_SHIFT,
) -> None:
    """Backfill the landing folder with ticks from the days before a run date, by company and day."""
    if tickers:
        loaders.add_initial_watermarks(read_tickers(spark, tickers), state)
    loaders.backfill(
        _load_quotes(spark, quotes, tickers),
        day or dt.date.today(),
        state,
        landing,
        days,
        shift,
    )


@command
def ingest(spark: SparkSession, landing: str, output: str, errors: str) -> None:
    """Append landing files that have not been ingested yet to a tick history."""
    landing_jobs.ingest(
        landing_jobs.find_files_to_load(spark, landing, output, merging=False),
        output,
        errors,
    )


@command
def publish(spark: SparkSession, landing: str, sink: MessageSink, errors: str) -> None:
    """Publish all lines written by the online loader as JSON tick messages, e.g. for a replay."""
    landing_jobs.publish(read_landing_folder(spark, landing), sink, errors)


@command
def merge(
    spark: SparkSession, landing: str, history: str, misfiled_days: int | None = None
) -> None:
    """Upsert ticks from the landing folder into the tick history."""
    pending_files = landing_jobs.find_files_to_load(
        spark, landing, history, merging=True
    )
    landing_jobs.merge_into_history(pending_files, history, misfiled_days)


@command
def compact(
    spark: SparkSession,
    history: str,
    day: dt.date | None = None,
    errors: str | None = None,
) -> None:
    """Compact the daily partitions of a tick history or archive that precede a given day."""
    landing_jobs.compact(spark, history, day or dt.date.today(), errors)


@command
def sync_history(
    spark: SparkSession,
    quotes: str,
    state: str,
    landing: str,
    history: str,
    errors: str,
    checkpoint: str,
    day: dt.date | None = None,
) -> None:
    """Run both loaders and update the tick history with the provider's latest values."""
    quotes_df = _load_quotes(spark, quotes, None)
    chains.sync_history(
        quotes_df,
        day or dt.date.today(),
        state,
        landing,
        history,
        errors,
        Run(checkpoint),
    )


@command
def follow(
    spark: SparkSession,
    patterns: str,
    aliases: str,
    quotes: str,
    state: str,
    landing: str,
    history: str,
    derived: chains.MarketTables,
    day: dt.date | None = None,
    whole_words: bool = False,
) -> None:
    """Onboard new tickers from the dictionary, populating their prices, flags, aggregates and watermarks."""
    patterns_df = read_dictionary(spark, patterns, "company_patterns")
    aliases_df = read_dictionary(spark, aliases, "company_aliases")
    quotes_df = _load_quotes(spark, quotes, None)
    chains.onboard_tickers(
        patterns_df,
        aliases_df,
        quotes_df,
        day or dt.date.today(),
        state,
        landing,
        history,
        derived,
        whole_words,
    )


@command
def decode(spark: SparkSession, messages: str, output: str, errors: str) -> None:
    """Decode an archived tick topic into typed ticks."""
    write_decoded(
        read_table(spark, messages, schemas.TABLES["tick_messages"]), output, errors
    )


@command
def channels(spark: SparkSession, feeds: str, output: str, errors: str) -> None:
    """Parse the feed list into one record per channel."""
    articles.write_channels(read_feed_lines(spark, feeds), output, errors)


@command
def enrich(spark: SparkSession, items: str, news: NewsOptions, output: str) -> None:
    """Rebuild the enriched table by deduplicating, cleaning, scoring and flagging articles."""
    articles.write_enriched(
        read_table(spark, items, schemas.ARTICLES),
        news.matcher(spark),
        news.scorer(spark),
        output,
    )


@command
def enrich_day(
    spark: SparkSession,
    items: str,
    news: NewsOptions,
    output: str,
    day: dt.date | None = None,
) -> None:
    """Overwrite one day of the enriched table."""
    articles_df = read_table(spark, items, schemas.ARTICLES)
    articles.write_enriched_day(
        articles_df, news.matcher(spark), news.scorer(spark), output, day
    )


@command
def add_flags(
    spark: SparkSession, patterns: str, enriched: str, whole_words: bool = False
) -> None:
    """Add mention flags for new companies to the enriched table."""
    articles.add_missing_flags(
        read_dictionary(spark, patterns, "company_patterns"), enriched, whole_words
    )


@command
def upsert_articles(spark: SparkSession, items: str, output: str, errors: str) -> None:
    """Upsert feed items into the table that holds the current version of each link."""
    articles.upsert_articles(read_table(spark, items, _ITEMS_SCHEMA), output, errors)


@command
def join(
    spark: SparkSession,
    history: str,
    enriched: str,
    aliases: str,
    output: str,
    since: dt.date = FIRST_TRADE_DATE,
    until: dt.date | None = None,
    pool_newsless: bool = False,
) -> None:
    """Rebuild the table of daily bars joined with the articles that mention each company."""
    ticks_df = read_table_with_recovery(spark, history, schemas.TICK_PRICES)
    enriched_df = articles.open_enriched_table(spark, enriched).read()
    aliases_df = read_dictionary(spark, aliases, "company_aliases")
    if until:
        market.write_joined_days(
            ticks_df, enriched_df, aliases_df, output, since, until, pool_newsless
        )
    else:
        market.write_joined(
            ticks_df, enriched_df, aliases_df, output, since, pool_newsless
        )


@command
def aggregate(spark: SparkSession, joined: str, media: str, financial: str) -> None:
    """Rebuild the media and financial aggregate tables from the joined table."""
    market.write_aggregates(
        market.open_joined_table(spark, joined).read(), media, financial
    )


@command
def refresh_media(
    spark: SparkSession,
    items: str,
    fetched_from: dt.datetime,
    history: str,
    news: NewsOptions,
    aliases: str,
    media: str,
    since: dt.date = FIRST_TRADE_DATE,
) -> None:
    """Refresh the media aggregate table for the days that have new feed items."""
    items_df = read_table(spark, items, _ITEMS_SCHEMA)
    ticks_df = read_table_with_recovery(spark, history, schemas.TICK_PRICES)
    new_items_df = items_df.filter(
        F.col("fetched_at") >= timestamp_ntz_literal(fetched_from)
    )
    market.refresh_media(
        new_items_df, items_df, ticks_df, news.rules(spark, aliases), media, since
    )


@command
def charts(
    spark: SparkSession,
    financial: str,
    media: str,
    output: str,
    day: dt.date | None = None,
) -> None:
    """Write the data for the ranking, scatter and box plots as tables in the output directory."""
    daily_df = materialize(market.read_analysis(spark, financial, media))
    chart_dfs = {
        "ranking": analysis.rank_by_mentions(
            daily_df.filter(F.col("trade_date") == (day or dt.date.today()))
        ),
        "scatter_points": analysis.scatter_points(daily_df),
        "scatter_summary": analysis.scatter_summary(analysis.scatter_points(daily_df)),
        "boxes": analysis.compute_box_plot_stats(daily_df),
        "box_outliers": analysis.box_outliers(daily_df),
    }
    for name, df in chart_dfs.items():
        open_table(spark, f"{output}/{name}").overwrite(df)


@command
def rebuild_all(
    spark: SparkSession,
    landing: str,
    history: str,
    items: str,
    news: NewsOptions,
    aliases: str,
    output: str,
    run_id: str,
    since: dt.date = FIRST_TRADE_DATE,
) -> None:
    """Run the full batch pipeline into an output directory, or resume the run with the given ID."""
    ticks_df = read_table_with_recovery(spark, history, schemas.TICKS)
    articles_df = read_table(spark, items, schemas.ARTICLES)
    rebuild_tables(
        read_landing_folder(spark, landing),
        ticks_df,
        articles_df,
        news.rules(spark, aliases),
        output,
        run_id,
        since,
    )


@command
def train_tone(
    spark: SparkSession, items: str, labels: str, test_from: dt.date, output: str
) -> None:
    """Train the article tone model on reader ratings and save it with its evaluation report."""
    labels_df = read_table(spark, labels, schemas.TABLES["tone_labels"])
    training.train_tone(
        read_table(spark, items, _ITEMS_SCHEMA), labels_df, output, test_from
    )


@command
def train_direction(
    spark: SparkSession, financial: str, media: str, test_from: dt.date, output: str
) -> None:
    """Train the next-day price direction model and save it with its evaluation report."""
    financial_df, media_df = (
        market.open_aggregate_table(spark, location).read()
        for location in (financial, media)
    )
    training.train_direction(financial_df, media_df, output, test_from)


@command
def forecast(
    spark: SparkSession,
    financial: str,
    media: str,
    model: str,
    output: str,
    day: dt.date | None = None,
) -> None:
    """Predict the probability of a price rise on the next trading day for each company mentioned on a day."""
    daily_df = market.read_analysis(spark, financial, media).filter(
        F.col("trade_date") == (day or dt.date.today())
    )
    predictions_df = predict_direction(
        daily_df,
        LogisticRegressionModel.load(training.get_latest_model_path(spark, model)),
    )
    market.open_aggregate_table(spark, output).replace_partitions(predictions_df)


@command
def stream_load(
    spark: SparkSession,
    quotes: str,
    state: str,
    landing: str,
    run: Run,
    tickers: str | None = None,
    shift: dt.timedelta | None = TICK_CLOCK_SHIFT,
) -> None:
    """Stream new ticks from incoming polls to the landing folder and advance the watermarks."""
    quotes_df = stream_table(spark, quotes, schemas.TABLES["quote_polls"])
    tickers_df = read_tickers(spark, tickers) if tickers else None
    await_query_termination(
        start_online_loader(quotes_df, tickers_df, state, landing, run, shift)
    )


@command
def stream_publish(
    spark: SparkSession, landing: str, sink: MessageSink, run: Run
) -> None:
    """Publish the lines of each new online loader file as JSON tick messages."""
    with small_file_read_settings(spark):
        await_query_termination(
            start_tick_publisher(stream_landing_folder(spark, landing), sink, run)
        )


@command
def stream_windows(
    spark: SparkSession, source: MessageSource, sink: MessageSink, run: Run
) -> None:
    """Publish five-minute window statistics of the tick messages as JSON."""
    await_query_termination(
        windows.start_window_stats(source.read_stream(spark), sink, run)
    )


@command
def stream_alerts(
    spark: SparkSession,
    source: MessageSource,
    history: str,
    output: str,
    run: Run,
    day: dt.date | None = None,
) -> None:
    """Write alerts for windows whose volatility far exceeds the company's baseline before a given day."""
    baselines_df = compute_volatility_baselines(
        read_table_with_recovery(spark, history, schemas.TICKS),
        timestamp_ntz_literal(day or dt.date.today()),
    )
    await_query_termination(
        windows.start_volatility_alerts(
            source.read_stream(spark), baselines_df, output, run
        )
    )


@command
def stream_sessions(
    spark: SparkSession, source: MessageSource, output: str, run: Run
) -> None:
    """Sessionize each company's ticks and write each session when it closes."""
    await_query_termination(
        windows.start_feed_sessions(source.read_stream(spark), output, run)
    )


@command
def stream_bars(
    spark: SparkSession, source: MessageSource, output: str, run: Run
) -> None:
    """Continuously update a table of daily bars."""
    await_query_termination(
        tables.start_daily_bars(source.read_stream(spark), output, run)
    )


@command
def stream_archive(
    spark: SparkSession, source: MessageSource, output: str, errors: str, run: Run
) -> None:
    """Archive the tick messages as typed, deduplicated ticks."""
    await_query_termination(
        tables.start_tick_archive(source.read_stream(spark), output, errors, run)
    )


@command
def stream_landing(
    spark: SparkSession, landing: str, output: str, errors: str, run: Run
) -> None:
    """Watch the landing folder and append each new file to a tick history."""
    with small_file_read_settings(spark):
        await_query_termination(
            start_landing_ingestion(
                stream_landing_folder(spark, landing), output, errors, run
            )
        )


@command
def stream_media(
    spark: SparkSession,
    items: str,
    news: NewsOptions,
    aliases: str,
    state: str,
    output: str,
    run: Run,
) -> None:
    """Continuously update each company's daily mention and tone aggregates."""
    articles_df = stream_table(spark, items, schemas.ARTICLES)
    await_query_termination(
        tables.start_media_aggregates(
            articles_df, news.rules(spark, aliases), state, output, run
        )
    )


@command
def stream_hours(
    spark: SparkSession,
    source: MessageSource,
    items: str,
    news: NewsOptions,
    aliases: str,
    output: str,
    run: Run,
) -> None:
    """Continuously join each company's hourly price range with the news from the same hour."""
    messages_df = source.read_stream(spark)
    items_df = stream_table(spark, items, _ITEMS_SCHEMA)
    await_query_termination(
        tables.start_hourly_news_join(
            messages_df, items_df, news.rules(spark, aliases), output, run
        )
    )


def _load_quotes(spark: SparkSession, location: str, tickers: str | None) -> DataFrame:
    quotes_df = read_table(spark, location, schemas.TABLES["quote_polls"])
    return (
        quotes_df.join(read_tickers(spark, tickers), "company", "left_semi")
        if tickers
        else quotes_df
    )


def _show_preview(df: DataFrame) -> None:
    df.printSchema()
    df.show(truncate=40)
