"""Jobs that append landed CSV files to the history table, merge them into it, or publish them as messages.

All writers share one history table. Ticks loaded from a file keep their `file_path` and `line_no`, and a ledger
inside the table's folder tracks the appended and merged files. Ticks and ledger entries are committed together.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpress import files
from tickpress.functions.expressions import isin_null_safe
from tickpress.functions.times import parse_day
from tickpress.operators.landing import (
    LINE_KEY,
    TICK_KEY,
    bad_lines,
    build_file_ledger,
    parse_landed_ticks,
    parse_landing_lines,
    upsert_ticks,
    filter_online_files,
    build_tick_payloads,
    select_history_columns,
    deduplicate_landed_ticks,
)
from tickpress.operators.shaping import join_summary
from tickpress.session import cached, materialize
from tickpress.sinks.partitions import collect_partition_values
from tickpress.sinks.tables import FolderTable
from tickpress.sources.landing import read_landing_folder
from tickpress.sources.messages import MessageSink


def open_history_table(spark: SparkSession, path: str) -> FolderTable:
    """Open the tick history table, partitioned by trade date."""
    return FolderTable(spark, path, ("trade_date",))


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Read the ledger of the history table at `path`: one row per appended file and one per `merged` file."""
    return _open_ledger_table(open_history_table(spark, path)).read().drop("file_day")


def find_files_to_load(
    spark: SparkSession, folder: str, path: str, merging: bool
) -> DataFrame:
    """Read a landing folder without opening old files already processed into the history table at `path`."""
    ledger = _open_ledger_table(open_history_table(spark, path))
    processed_files = (
        ledger.read().filter(F.col("merged") | F.lit(not merging))
        if ledger.exists()
        else None
    )
    return read_landing_folder(spark, folder, processed_files)


def ingest(landing_files: DataFrame, path: str, quarantine_path: str) -> FolderTable:
    """Append valid lines from unprocessed files to the history table at `path`, and quarantine invalid lines."""
    table = open_history_table(landing_files.sparkSession, path)
    table.prepare_update()
    with cached(
        _open_ledger_table(table)
        .missing(_add_file_day(landing_files), ["file_path"])
        .drop("file_day")
    ) as new_files:
        with cached(parse_landing_lines(new_files)) as lines:
            _quarantine_bad_lines(lines, quarantine_path)
            table.append(
                select_history_columns(parse_landed_ticks(lines)),
                also=_build_ledger_entries(table, new_files, lines, merged=False),
            )
    return table


def publish(landing_files: DataFrame, sink: MessageSink, errors_path: str) -> DataFrame:
    """Send each valid line of the online files to `sink` as a tick message, and return the messages."""
    lines = parse_landing_lines(filter_online_files(landing_files))
    _quarantine_bad_lines(lines, errors_path)
    messages = build_tick_payloads(lines)
    sink.write(messages)
    return messages


def merge_into_history(
    landing_files: DataFrame, path: str, misfiled_days: int | None = None
) -> DataFrame:
    """Upsert unmerged files into the history table at `path`, rewriting only the affected partitions.

    A stored tick from a newer file takes precedence, so file arrival order does not matter. A stored tick's
    partition date may differ from its timestamp's date, so each partition is scanned once for such ticks and
    the results are saved in an index. If the offset has a known maximum, pass it as `misfiled_days` to skip the scan.

    Returns the company and time of each newly merged tick with its `outcome`, `updated` or `inserted`.
    """
    table = open_history_table(landing_files.sparkSession, path)
    table.prepare_update()
    candidate_files = _add_file_day(landing_files).withColumn("merged", F.lit(True))
    new_files = (
        _open_ledger_table(table)
        .missing(candidate_files, ["file_path", "merged"])
        .drop("file_day", "merged")
    )
    with cached(new_files), cached(parse_landing_lines(new_files)) as lines:
        incoming_ticks = materialize(
            deduplicate_landed_ticks(parse_landed_ticks(lines))
        )
        if not table.exists():
            table.append(incoming_ticks.limit(0))
        days = collect_partition_values(incoming_ticks, "trade_date")
        index = _TickDateIndex(table) if misfiled_days is None else None
        stored_ticks = select_history_columns(
            table.read_partitions(
                index.holding(days)
                if index
                else _get_nearby_partitions(incoming_ticks, misfiled_days)
            )
        )
        candidate_ticks = stored_ticks.filter(
            isin_null_safe(F.col("tick_time").cast("date"), days)
        )
        matched_ticks = materialize(
            candidate_ticks.join(incoming_ticks, TICK_KEY, "left_semi")
        )
        latest_ticks = deduplicate_landed_ticks(
            incoming_ticks.unionByName(matched_ticks.filter(F.isnotnull("file_path")))
        )
        other_days = collect_partition_values(matched_ticks, "trade_date") - days
        merged_ticks = upsert_ticks(
            table.read_partitions(days | other_days),
            latest_ticks,
            replacing=incoming_ticks,
        )
        table.rewrite(
            merged_ticks,
            vacated=other_days,
            also=_build_ledger_entries(table, new_files, lines, merged=True),
        )
    if index:
        index.save(rewritten=days | other_days)
    updated_keys = matched_ticks.select(
        *TICK_KEY, F.lit("updated").alias("outcome")
    ).distinct()
    return (
        incoming_ticks.select(*TICK_KEY)
        .join(updated_keys, TICK_KEY, "left")
        .fillna({"outcome": "inserted"})
    )


def read_history_with_outcomes(outcomes: DataFrame, path: str) -> DataFrame:
    """Read the history table at `path` with each row's merge `outcome`, defaulting to `kept`."""
    history = open_history_table(outcomes.sparkSession, path).read().drop(*LINE_KEY)
    with_outcomes = join_summary(history, outcomes, TICK_KEY, "left").fillna(
        {"outcome": "kept"}
    )
    return with_outcomes.select(*history.columns, "outcome")


def compact(
    spark: SparkSession,
    path: str,
    first_open_day: dt.date | str,
    quarantine_path: str | None = None,
) -> None:
    """Compact partitions before `first_open_day` in the history table, its ledger and the optional quarantine table."""
    history = open_history_table(spark, path)
    for table in (
        history,
        _open_ledger_table(history),
        *([_open_quarantine_table(spark, quarantine_path)] if quarantine_path else []),
    ):
        table.compact(before=parse_day(first_open_day))


class _TickDateIndex:
    """Index of the tick dates each history partition may contain. Changed partitions are rescanned."""

    def __init__(self, history: FolderTable):
        self._history = history
        self._path = f"{history.path}/_tick_days.json"
        self._versions = history.partition_versions()
        saved_entries = files.read_record(history.spark, self._path).get("days", [])
        self._dates = {
            day: dates
            for day, version, dates in saved_entries
            if version and version == self._versions.get(day)
        }
        if changed_days := self._versions.keys() - self._dates.keys():
            tick_day = F.col("tick_time").cast("date").alias("tick_day")
            date_pairs = (
                history.read_partitions(changed_days)
                .select("trade_date", tick_day)
                .distinct()
            )
            dates_by_partition = date_pairs.groupBy(
                F.col("trade_date").cast("string")
            ).agg(F.expr("collect_list(string(tick_day))"))
            self._dates |= {day: [] for day in changed_days} | dict(
                dates_by_partition.collect()
            )

    def holding(self, dates: set[str]) -> set[str | None]:
        """Return the partitions that may contain ticks on any of `dates`."""
        return {
            day
            for day, tick_dates in self._dates.items()
            if not dates.isdisjoint(tick_dates)
        }

    def save(self, rewritten: set[str | None]) -> None:
        """Save the index. A merge only adds ticks to their own date's partition, so `rewritten` needs no rescan."""
        versions = self._versions | self._history.partition_versions(rewritten)
        dates = self._dates | {
            day: list({day, *self._dates.get(day, [])}) for day in rewritten
        }
        entries = [(day, version, dates[day]) for day, version in versions.items()]
        files.write_record(self._history.spark, self._path, {"days": entries})


def _open_ledger_table(history: FolderTable) -> FolderTable:
    return history.side_table("ledger", ("file_day",), lookup="file_path")


def _open_quarantine_table(spark: SparkSession, path: str) -> FolderTable:
    return FolderTable(spark, path, ("file_day",), lookup="file_path")


def _build_ledger_entries(
    history: FolderTable, new_files: DataFrame, lines: DataFrame, merged: bool
):
    return _open_ledger_table(history), _add_file_day(
        build_file_ledger(new_files, lines).withColumn("merged", F.lit(merged))
    )


def _quarantine_bad_lines(lines: DataFrame, quarantine_path: str) -> None:
    _open_quarantine_table(lines.sparkSession, quarantine_path).append_missing(
        _add_file_day(bad_lines(lines)), LINE_KEY
    )


def _add_file_day(df: DataFrame) -> DataFrame:
    """Add `file_day` from the file name's date prefix, if any, so file lookups can prune to one partition."""
    day = F.regexp_extract("file_path", r"/(\d{4}-\d\d-\d\d)[^/]*\z", 1)
    return df.withColumn("file_day", day.try_cast("date"))


def _get_nearby_partitions(ticks: DataFrame, max_offset_days: int) -> set[str]:
    date_range = F.sequence(
        F.date_sub("trade_date", max_offset_days),
        F.date_add("trade_date", max_offset_days),
    )
    return collect_partition_values(
        ticks.select("trade_date")
        .distinct()
        .select(F.explode(date_range).alias("day")),
        "day",
    )
