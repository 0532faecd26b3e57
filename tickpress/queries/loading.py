"""Queries that run the loaders and the landing file jobs and report on their results."""

from pyspark.sql import DataFrame, SparkSession

from tickpress import schemas
from tickpress.operators.audits import check_load_freshness
from tickpress.operators.landing import LINE_KEY, add_merge_outcomes
from tickpress.operators.quotes import build_quote_time_mapping, find_revised_bars
from tickpress.plans import chains, landing, loaders
from tickpress.queries.inputs import InputTables
from tickpress.sources.messages import JsonLinesFolder


def normalise_quote_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the provider's timezone-aware bar times to tick time and UTC, with the difference in minutes.

    Tick time is the exchange's local time plus a fixed six hours, so its offset from UTC varies by
    exchange.
    """
    return build_quote_time_mapping(InputTables(spark, data_dir).table("quote_polls"))


def quote_revision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars that the provider revised between polls, which an incremental load misses.

    The online loader lands only the first eligible version of a bar, so a bar listed here may need a
    backfill to get its final values.
    """
    return find_revised_bars(InputTables(spark, data_dir).table("quote_polls"))


def load_tick_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the online loader from the saved watermarks and return the landed ticks.

    Each poll contains all of the day's ticks so far. Only ticks after the company's watermark are written
    as CSV, each attributed to its source poll, and then the watermarks are saved.
    """
    data = InputTables(spark, data_dir)
    return loaders.load_increment(
        data.table("quote_polls"), data.state(), data.output("landing")
    )


def advance_load_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the polls into the loader's state and return each company's old and new watermark.

    No landing files are written. New companies are inserted, and a watermark never decreases.
    """
    data = InputTables(spark, data_dir)
    return loaders.advance_watermarks(data.table("quote_polls"), data.state())


def backfill_four_weeks(
    spark: SparkSession, data_dir: str, run_date: str = "2024-02-02"
) -> DataFrame:
    """Run the history loader for the 28 days before `run_date` and return the landed ticks.

    Each day is taken from the latest poll that covers it, which has the provider's final values. The loader
    writes CSV files by company and day and sets the watermarks.
    """
    data = InputTables(spark, data_dir)
    return loaders.backfill(
        data.table("quote_polls"),
        run_date,
        data.output("marks"),
        data.output("landing"),
    )


def load_freshness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each company's saved watermark is behind, equal to or ahead of its latest stored tick.

    A watermark ahead of the history means that landed ticks have not been merged yet. One behind it means
    that ticks will be landed again.
    """
    data = InputTables(spark, data_dir)
    return check_load_freshness(data.table("load_marks"), data.ticks)


def ingest_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed CSV lines as typed ticks, quarantine invalid lines, and return the stored ticks.

    Each tick keeps its file path and line number for lineage. Overlapping files produce duplicate ticks,
    which the merge resolves.
    """
    data = InputTables(spark, data_dir)
    history_table = landing.ingest(
        data.landing_files, data.output("history"), data.output("quarantine")
    )
    return history_table.read().select(*LINE_KEY, *schemas.TICKS)


def publish_landed_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the online loader's CSV lines as JSON tick messages and return the messages.

    This connects the loader to the streaming jobs. Field values are published as strings, and the consumer
    is responsible for validating them.
    """
    data = InputTables(spark, data_dir)
    return landing.publish(
        data.landing_files, JsonLinesFolder(data.output("topic")), data.output("errors")
    )


def merge_landed_into_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed ticks into a copy of the history table and return it with each row's merge outcome.

    The latest landed line for each company and tick time replaces any stored rows with that key, which
    applies corrections and fills gaps.
    """
    data = InputTables(spark, data_dir)
    history_path = data.output("history")
    landing.open_history_table(spark, history_path).overwrite(data.ticks)
    return landing.read_history_with_outcomes(
        landing.merge_into_history(data.landing_files, history_path), history_path
    )


def sync_price_history(
    spark: SparkSession, data_dir: str, run_date: str = "2024-02-02"
) -> DataFrame:
    """Run both loaders and all three history writers on a copy of the history; return it with merge outcomes.

    The online loader lands the first eligible version of a bar. The backfill lands the provider's final values,
    and the merge replaces the earlier version with them.
    """
    data = InputTables(spark, data_dir)
    landing_dir, history_path, quarantine_path = map(
        data.output, ("landing", "history", "quarantine")
    )
    history_table = landing.open_history_table(spark, history_path)
    history_table.overwrite(data.ticks)
    chains.sync_history(
        data.table("quote_polls"),
        run_date,
        data.state(),
        landing_dir,
        history_path,
        quarantine_path,
        data.run(),
    )
    return add_merge_outcomes(history_table.read(), data.ticks)
