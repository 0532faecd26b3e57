"""Pipelines that run the loaders and their downstream jobs. Each is safe to rerun after a failure."""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tickpress.plans import articles, loaders, market
from tickpress.plans import landing as writers
from tickpress.session import materialize, small_file_read_settings
from tickpress.sources.landing import read_landing_folder, stream_landing_folder
from tickpress.sources.messages import MessageSink
from tickpress.streaming.landing import start_landing_ingestion, start_tick_publisher
from tickpress.streaming.running import Run, await_query_termination
from tickpress.streaming.windows import start_window_stats


@dataclass(frozen=True)
class MarketTables:
    """Locations of the four derived tables, as folder paths or catalog table names."""

    enriched: str
    joined: str
    media: str
    financial: str


def sync_history(
    quotes: DataFrame,
    run_date: dt.date | str,
    state: str,
    landing: str,
    history_path: str,
    quarantine_path: str,
    run: Run,
) -> None:
    """Load new ticks and the four weeks before `run_date` into the history table, keeping the latest poll's values.

    Each load is appended as soon as it lands, then the merge deduplicates to one row per landed tick. The backfill
    stores its watermarks separately, so it never causes the online loader to skip a tick, whichever runs first.
    """
    spark = quotes.sparkSession
    loaders.load_increment(quotes, state, landing)
    with small_file_read_settings(spark):
        await_query_termination(
            start_landing_ingestion(
                stream_landing_folder(spark, f"{landing}/online"),
                history_path,
                quarantine_path,
                run,
            )
        )
    loaders.backfill(
        quotes, run_date, loaders.get_backfill_state_path(spark, state), landing
    )
    writers.ingest(
        writers.find_files_to_load(
            spark, f"{landing}/history", history_path, merging=False
        ),
        history_path,
        quarantine_path,
    )
    writers.merge_into_history(
        writers.find_files_to_load(spark, landing, history_path, merging=True),
        history_path,
    )


def run_tick_pipeline(
    quotes: DataFrame,
    state: str,
    landing: str,
    topic: MessageSink,
    sink: MessageSink,
    run: Run,
    rehearse_retry: bool = False,
) -> None:
    """Land new ticks, publish their files to `topic`, and send statistics for closed windows to `sink`.

    `rehearse_retry` simulates a failure first: the loader stops before saving its watermarks, and its files
    are published. The regular run must then recover without sending duplicates.
    """
    spark = quotes.sparkSession

    def publish() -> None:
        with small_file_read_settings(spark):
            await_query_termination(
                start_tick_publisher(
                    stream_landing_folder(spark, f"{landing}/online"),
                    topic,
                    run.part("publish"),
                )
            )

    if rehearse_retry:
        loaders.load_increment(quotes, state, landing, stop_before_marks=True)
        publish()
    loaders.load_increment(quotes, state, landing)
    publish()
    await_query_termination(
        start_window_stats(topic.read_stream(spark), sink, run.part("windows"))
    )


def onboard_tickers(
    patterns: DataFrame,
    aliases: DataFrame,
    quotes: DataFrame,
    run_date: dt.date | str,
    state: str,
    landing: str,
    history_path: str,
    tables: MarketTables,
    whole_words: bool = False,
) -> DataFrame:
    """Backfill the tables for tickers added to the company dictionary, and return each new `company`.

    A ticker is new if it has no watermark. It gets four weeks of prices, a flag on all stored articles, and rows
    in the joined and aggregate tables. Its watermark is saved last, so a retry after a failure still treats it as new.
    """
    spark = quotes.sparkSession
    tickers = aliases.selectExpr("ticker AS company")
    new_tickers = materialize(
        tickers.join(loaders.read_watermarks(spark, state), "company", "left_anti")
    )
    new_ticker_quotes = quotes.join(new_tickers, "company", "left_semi")
    landed_ticks = loaders.backfill(
        new_ticker_quotes,
        run_date,
        loaders.get_backfill_state_path(spark, state),
        landing,
    )
    new_ticker_files = read_landing_folder(spark, f"{landing}/history").join(
        new_tickers, "company", "left_semi"
    )
    writers.merge_into_history(new_ticker_files, history_path)
    articles.add_missing_flags(patterns, tables.enriched, whole_words)
    enriched = articles.open_enriched_table(spark, tables.enriched).read()
    joined_table = market.write_joined(
        writers.open_history_table(spark, history_path).read(),
        enriched,
        aliases,
        tables.joined,
    )
    market.write_aggregates(joined_table.read(), tables.media, tables.financial)
    loaders.save_marks(loaders.compute_watermarks(landed_ticks, new_tickers), state)
    return new_tickers
