"""Queries that run a streaming job over the contents of an input table and return the job's output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpress.functions.times import timestamp_ntz_literal, parse_day
from tickpress.operators.bars import compute_volatility_baselines
from tickpress.operators.shaping import with_row_index
from tickpress.plans.chains import run_tick_pipeline
from tickpress.plans.landing import compact, open_history_table, read_ledger
from tickpress.queries.inputs import InputTables
from tickpress.session import materialize
from tickpress.sinks.tables import FolderTable, file_counts
from tickpress.sources.messages import JsonLinesFolder
from tickpress.streaming import landing, tables, windows
from tickpress.streaming.running import await_query_termination


def stream_tick_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate JSON tick messages into five-minute windows and emit each closed window's statistics as JSON.

    A window closes once a tick five minutes past its end has arrived, so the final windows are not
    emitted. The result is read back from the sink.
    """
    data = InputTables(spark, data_dir)
    sink = JsonLinesFolder(data.output("windows"))
    await_query_termination(
        windows.start_window_stats(
            data.spread_stream("tick_messages"), sink, data.run()
        )
    )
    return windows.decode_windows(sink.read(spark))


def stream_tick_window_restart(
    spark: SparkSession, data_dir: str, stop_at: str = "2024-01-31 18:02:00"
) -> DataFrame:
    """Restart the window job at broker time `stop_at` and return each window with the run that emitted it.

    This simulates an outage on recorded data: open windows are restored from the checkpoint, late ticks
    for windows already emitted are dropped, and no window is emitted twice.
    """
    data = InputTables(spark, data_dir)
    sink = JsonLinesFolder(data.output("windows"))
    messages = data.table("tick_messages")
    is_before_stop = F.col("broker_time") < timestamp_ntz_literal(stop_at)

    def run_window_job(backlog: DataFrame) -> DataFrame:
        await_query_termination(
            windows.start_window_stats(
                data.deliver("tick_messages", backlog), sink, data.run()
            )
        )
        return sink.read(spark)

    first_run_output = run_window_job(messages.filter(is_before_stop))
    first_run_files = materialize(
        first_run_output.select("file_name", F.lit(1).alias("run_no")).distinct()
    )
    emitted = (
        run_window_job(messages.filter(~is_before_stop))
        .join(first_run_files, "file_name", "left")
        .fillna({"run_no": 2})
    )
    return windows.decode_windows(emitted, "run_no")


def stream_volatility_alerts(
    spark: SparkSession, data_dir: str, history_until: str = "2024-01-26"
) -> DataFrame:
    """Return alerts for windows whose volatility exceeds three times the company's baseline.

    Baselines use the ticks before `history_until`; a company with no history raises no alerts. An alert
    is written when its window closes.
    """
    data = InputTables(spark, data_dir)
    baselines = compute_volatility_baselines(
        data.ticks, timestamp_ntz_literal(history_until)
    )
    output_path = data.output("alerts")
    messages = data.spread_stream("tick_messages")
    await_query_termination(
        windows.start_volatility_alerts(messages, baselines, output_path, data.run())
    )
    return spark.read.schema(windows.ALERTS_SCHEMA).parquet(output_path)


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each company's ticks into session windows; gaps between sessions indicate halts or outages.

    A session ends after more than ten minutes of inactivity and is written once the watermark has passed
    its end.
    """
    data = InputTables(spark, data_dir)
    messages = data.spread_stream("tick_messages")
    output_path = data.output("sessions")
    await_query_termination(
        windows.start_feed_sessions(messages, output_path, data.run())
    )
    return spark.read.schema(windows.SESSIONS_SCHEMA).parquet(output_path)


def stream_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update daily bars from the tick stream, including late ticks.

    Each micro-batch upserts the affected bars, so the current day's bar can be queried during trading
    hours.
    """
    data = InputTables(spark, data_dir)
    await_query_termination(
        tables.start_daily_bars(
            data.stream("tick_messages"), data.output("bars"), data.run()
        )
    )
    return tables.read_output(spark, data.output("bars"))


def stream_archive_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the tick stream as typed rows, dropping redelivered duplicates but keeping corrections.

    Ticks are deduplicated against the archive itself, so duplicates are caught however late they arrive.
    Messages missing a company or timestamp go to an error table.
    """
    data = InputTables(spark, data_dir)
    archive_path = data.output("online")
    errors_path = data.output("errors")
    await_query_termination(
        tables.start_tick_archive(
            data.stream("tick_messages"), archive_path, errors_path, data.run()
        )
    )
    return tables.read_output(spark, archive_path)


def stream_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest landing files into the history table as they arrive and return the file ledger.

    The ledger records whether each file was loaded fully, partially or not at all. Invalid lines are
    written to a quarantine table.
    """
    data = InputTables(spark, data_dir)
    history_path = data.output("history")
    quarantine_path = data.output("quarantine")
    await_query_termination(
        landing.start_landing_ingestion(
            data.stream("tick_files"), history_path, quarantine_path, data.run()
        )
    )
    return read_ledger(spark, history_path).drop("merged")


def compact_closed_days(
    spark: SparkSession, data_dir: str, first_open_day: str = "2024-01-29"
) -> DataFrame:
    """Ingest the landing files in four batches, compact the closed days, and count rows and files per day.

    The ingestion stream adds one file per day and batch. Compaction runs after the third batch and again after
    the fourth, whose late ticks add files to days that were already compacted.
    """
    data = InputTables(spark, data_dir)
    num_batches = 4
    history_path = data.output("history")
    quarantine_path = data.output("quarantine")
    indexed_files = materialize(
        with_row_index(data.table("tick_files"), "file_no", "file_path")
    )
    for batch_index in range(num_batches):
        file_stream = data.deliver(
            "tick_files",
            indexed_files.filter(F.col("file_no") % num_batches == batch_index),
        )
        await_query_termination(
            landing.start_landing_ingestion(
                file_stream, history_path, quarantine_path, data.run()
            )
        )
        if batch_index >= num_batches - 2:
            compact(spark, history_path, first_open_day, quarantine_path)
    ticks = open_history_table(spark, history_path).read()
    trade_date = F.col("trade_date")
    day_state = (
        F.when(trade_date < parse_day(first_open_day), "closed")
        .otherwise("open")
        .alias("day_state")
    )
    daily_stats = ticks.groupBy(trade_date, day_state).agg(
        F.count("*").alias("tick_count"),
        F.count_distinct("company").alias("company_count"),
        F.sum("volume").alias("total_volume"),
    )
    return daily_stats.join(
        file_counts(ticks, trade_date).selectExpr("key AS trade_date", "file_count"),
        "trade_date",
    )


def stream_online_loader(
    spark: SparkSession, data_dir: str, stop_at: str = "2024-01-24 21:00:00"
) -> DataFrame:
    """Restart the streaming online loader at poll time `stop_at` and return each tick with the run that landed it.

    The second run reads only the later polls and resumes from the watermarks saved by the first.
    """
    data = InputTables(spark, data_dir)
    polls = data.table("quote_polls")
    is_before_stop = F.col("polled_at") < timestamp_ntz_literal(stop_at)
    tickers = data.aliases.selectExpr("ticker AS company")
    state = data.state()
    landing_dir = data.output("landing")

    def run_loader(run_no: int, backlog: DataFrame) -> DataFrame:
        poll_stream = data.deliver("quote_polls", backlog)
        log_path = data.output(f"run_{run_no}")
        await_query_termination(
            landing.start_online_loader(
                poll_stream, tickers, state, landing_dir, data.run(), log=log_path
            )
        )
        return FolderTable(spark, log_path).read().withColumn("run_no", F.lit(run_no))

    return run_loader(1, polls.filter(is_before_stop)).unionByName(
        run_loader(2, polls.filter(~is_before_stop))
    )


def run_live_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming pipeline end to end: polls, landing files, tick messages and five-minute statistics.

    The run simulates a loader failure just before the watermarks are saved. The retry must not create duplicates.
    """
    data = InputTables(spark, data_dir)
    topic = JsonLinesFolder(data.output("topic"))
    sink = JsonLinesFolder(data.output("windows"))
    quotes = data.table("quote_polls")
    run_tick_pipeline(
        quotes,
        data.state(),
        data.output("landing"),
        topic,
        sink,
        data.run(),
        rehearse_retry=True,
    )
    return windows.decode_windows(sink.read(spark))


def stream_media_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each company's daily mention count and sentiment from the stream of feed items.

    There is no join to prices, so weekends are included. Each article is counted once, however much later
    it is refetched.
    """
    data = InputTables(spark, data_dir)
    mentions_path = data.output("mentions")
    media_path = data.output("media")
    await_query_termination(
        tables.start_media_aggregates(
            data.stream("rss_items"), data.rules, mentions_path, media_path, data.run()
        )
    )
    return tables.read_output(spark, media_path)


def stream_ticks_with_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each company's hourly price range from the tick stream with that hour's news from the feed stream.

    Rows are bucketed by arrival time. An hour is written as soon as it has both a tick and a mention, and
    is updated as more data arrives.
    """
    data = InputTables(spark, data_dir)
    messages = data.stream("tick_messages")
    items = data.stream("rss_items")
    output_path = data.output("hours")
    await_query_termination(
        tables.start_hourly_news_join(
            messages, items, data.rules, output_path, data.run()
        )
    )
    return tables.read_output(spark, output_path)
