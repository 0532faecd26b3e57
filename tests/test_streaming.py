"""Tests for the streaming jobs across multiple input batches, restarts and micro-batch replays."""

import json
import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    LOOKUP_TABLES,
    assert_rows_equal,
    at,
    count_processed_values,
    make_csv_line,
    get_data_file_mtimes,
    day,
    fail,
    make_df,
    item,
    make_landing_file,
    payload,
    make_quote,
    table,
)
from tickpress import schemas
from tickpress.operators import quotes as quote_operators
from tickpress.operators.bars import flatten_window, compute_window_stats
from tickpress.operators.market_news import NewsRules
from tickpress.operators.mentions import CompanyMatcher
from tickpress.operators.messages import filter_timestamped_ticks
from tickpress.operators.sentiment import Lexicon
from tickpress.plans.landing import read_ledger
from tickpress.plans.loaders import read_watermarks
from tickpress.sinks.tables import FolderTable
from tickpress.sources.landing import stream_landing_folder
from tickpress.sources.messages import JsonLinesFolder
from tickpress.sources.tables import stream_table
from tickpress.streaming import landing, tables, windows
from tickpress.streaming.running import Run, await_query_termination

# Synthetic payload that no job can parse.
MALFORMED_JSON = b"\xff not JSON"


class FileStreamSource:
    """A Parquet directory with a known table schema, and the streaming DataFrame that reads it."""

    def __init__(self, spark, base_dir: Path, name: str):
        self._spark = spark
        self._name = name
        self._path = str(base_dir / name)
        (base_dir / name).mkdir()
        self.stream = stream_table(spark, self._path, schemas.TABLES[name])

    def deliver(self, *rows: dict) -> None:
        table(self._spark, self._name, rows).coalesce(1).write.mode("append").parquet(
            self._path
        )

    def send(self, *payloads: bytes, arrival: str = "12:00") -> None:
        self.deliver(
            *(
                {"msg_offset": 7, "broker_time": at(arrival), "payload": body}
                for body in payloads
            )
        )


@pytest.fixture
def topic(spark, tmp_path):
    return FileStreamSource(spark, tmp_path, "tick_messages")


@pytest.fixture
def feed(spark, tmp_path):
    return FileStreamSource(spark, tmp_path, "rss_items")


@pytest.fixture
def run(tmp_path):
    return Run(f"{tmp_path}/checkpoint", state_partitions=2)


@pytest.fixture
def output(tmp_path):
    return f"{tmp_path}/output"


@pytest.fixture(
    params=[100, 1], ids=["small dictionaries", "dictionaries beyond their limits"]
)
def rules(spark, request):
    """Yield rules with lookup tables below or above their size limits, then check that no scratch tables leaked."""
    patterns, aliases, lexicon = (
        table(spark, name, rows) for name, rows in LOOKUP_TABLES.items()
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_paths = set(checkpoint_dir.iterdir())
    matcher = CompanyMatcher(patterns, patterns_per_pass=request.param)
    yield NewsRules(matcher, Lexicon(lexicon, request.param).score_words, aliases)
    assert set(checkpoint_dir.iterdir()) == initial_paths


def delete_last_commit(run_config: Run) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a micro-batch and committing it."""
    commits_dir = Path(run_config.checkpoint, "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_windows_are_emitted_once_and_state_survives_restarts(
    spark, topic, output, run
):
    sink = JsonLinesFolder(output)

    def send_and_collect(*payloads):
        topic.send(*payloads)
        await_query_termination(windows.start_window_stats(topic.stream, sink, run))
        messages = (json.loads(row.payload) for row in sink.read(spark).collect())
        return sorted(messages, key=lambda message: message["window"]["start"])

    initial_payloads = [
        payload("10:01", high="1", low="0.5", volume="2"),
        payload("10:02", high="3"),
        MALFORMED_JSON,
    ]
    [first] = send_and_collect(
        *initial_payloads, payload("10:05", None), payload("10:10")
    )
    assert first == {
        "company_name": "A",
        "window": {
            "start": "2024-01-09T10:00:00.000Z",
            "end": "2024-01-09T10:05:00.000Z",
        },
        "volatility": 1.0,
        "count": 2,
        "min_min": 0.5,
        "high_high": 3.0,
        "total_volume": 2.0,
    }
    delete_last_commit(run)
    second = {
        "window": {
            "start": "2024-01-09T10:05:00.000Z",
            "end": "2024-01-09T10:10:00.000Z",
        },
        "count": 2,
    }
    assert send_and_collect(
        payload("10:03", high="99"), payload("10:06", None), payload("10:19:59")
    ) == [first, second]


def test_streaming_matches_batch_without_late_data(spark, topic, tmp_path, output, run):
    rng = random.Random(10)
    for start in range(0, 48, 12):
        minutes = [rng.randrange(max(start - 4, 0), start + 12) for _ in range(40)] + [
            start + 11
        ]
        topic.send(
            *(
                payload(f"10:{minute:02}", rng.choice(["A", None]), high=rng.random())
                for minute in minutes
            )
        )
    input_dir = f"{tmp_path}/tick_messages"
    sink = JsonLinesFolder(output)
    stream_df = stream_table(
        spark, input_dir, schemas.TABLES["tick_messages"], files_per_batch=1
    )
    await_query_termination(windows.start_window_stats(stream_df, sink, run))
    batch_rows = flatten_window(
        compute_window_stats(
            filter_timestamped_ticks(spark.read.parquet(input_dir)), "company_name"
        )
    ).collect()
    assert_rows_equal(
        windows.decode_windows(sink.read(spark)),
        [row for row in batch_rows if row.window_end <= at("10:42")],
    )


def test_processing_time_trigger_drops_late_ticks(spark, tmp_path, output):
    source = JsonLinesFolder(f"{tmp_path}/source")
    sink = JsonLinesFolder(output)
    Path(source.path).mkdir()
    query = windows.start_window_stats(
        source.read_stream(spark), sink, Run(f"{tmp_path}/checkpoint", "0 seconds", 2)
    )
    try:
        for times in (["10:01", "10:10"], ["10:03", "10:06", "10:15"]):
            source.write(
                make_df(
                    spark,
                    "payload string",
                    [(payload(time).decode(),) for time in times],
                ).coalesce(1)
            )
            query.processAllAvailable()
    finally:
        query.stop()
    counts_df = windows.decode_windows(sink.read(spark)).select(
        "window_start", "tick_count"
    )
    assert_rows_equal(counts_df, [(at("10:00"), 1), (at("10:05"), 1)])


def test_progress_and_late_ticks_are_logged(topic, output, run, caplog):
    caplog.set_level("INFO", "tickpress")
    for times in (["11:00"], ["10:00", "11:00"]):
        topic.send(*map(payload, times))
        await_query_termination(
            windows.start_window_stats(topic.stream, JsonLinesFolder(output), run)
        )
    assert "2 rows read, 1 late groups dropped" in caplog.text


def test_batch_failure_propagates_and_stops_query(topic, run):
    topic.send(MALFORMED_JSON)
    query = run.start_batches(topic.stream, fail)
    with pytest.raises(StreamingQueryException, match="breakdown"):
        await_query_termination(query)
    assert not query.isActive


def test_alerts_require_volatility_above_three_times_positive_baseline(
    spark, topic, output, run
):
    baseline_df = make_df(
        spark,
        "company string, baseline double",
        [("A", 0.5), ("EDGE", 1.0), ("FLAT", 0.0), (None, 0.1)],
    )
    topic.send(
        *(
            payload("10:00", name, high=high)
            for name in ("A", "EDGE", "FLAT", "NEW", None)
            for high in (1, 7)
        )
    )
    alert = ("A", at("10:00"), 3.0, 2, 0.5, 6.0)
    for time, expected in [("10:09", []), ("10:10", [alert]), ("11:00", [alert])]:
        topic.send(payload(time, None))
        await_query_termination(
            windows.start_volatility_alerts(topic.stream, baseline_df, output, run)
        )
        assert_rows_equal(
            spark.read.schema(windows.ALERTS_SCHEMA).parquet(output), expected
        )


def test_session_window_spans_midnight_and_restart(spark, topic, output, run):
    batches = [
        [payload("23:45", volume=1), payload("23:55")],
        [
            payload("2024-01-10 00:05", volume=2),
            payload("2024-01-10 00:15:01"),
            payload("2024-01-10 00:20", "B"),
        ],
        [payload("2024-01-11 00:00", None)],
    ]
    for payloads in batches:
        topic.send(*payloads)
        await_query_termination(windows.start_feed_sessions(topic.stream, output, run))
    assert_rows_equal(
        spark.read.parquet(output), [("A", at("23:45"), at("2024-01-10 00:05"), 3, 3.0)]
    )


def test_daily_bars_include_late_ticks(spark, topic, output, run):
    def make_tick(time, price, company="A"):
        return payload(time, company, open=price, high=price, low=price, close=price)

    topic.send(
        make_tick("10:00", 5),
        make_tick("10:00", 1, None),
        make_tick("2024-01-20 10:00", 7),
        MALFORMED_JSON,
    )
    await_query_termination(tables.start_daily_bars(topic.stream, output, run))
    delete_last_commit(run)
    topic.send(
        make_tick("09:00", 6), make_tick("10:00", 5), make_tick("11:00", 2, None)
    )
    await_query_termination(tables.start_daily_bars(topic.stream, output, run))
    expected = [
        ("A", day(9), 6.0, 6.0, 5.0, 5.0, 3),
        (None, day(9), 1.0, 2.0, 1.0, 2.0, 2),
    ]
    assert_rows_equal(
        tables.read_output(spark, output),
        [*expected, ("A", day(20), 7.0, 7.0, 7.0, 7.0, 1)],
    )


def test_archive_keeps_corrections_and_drops_duplicates(
    spark, topic, tmp_path, output, run
):
    errors_path = f"{tmp_path}/errors"
    no_company_payload = payload("10:00", None)
    topic.send(
        payload("10:00", close="1.0"),
        payload("10:00", close=1),
        payload("2024-01-20 10:00"),
        MALFORMED_JSON,
    )
    await_query_termination(
        tables.start_tick_archive(topic.stream, output, errors_path, run)
    )
    delete_last_commit(run)
    topic.send(
        payload("10:00", close=" 1 "), payload("10:00", close=2), no_company_payload
    )
    await_query_termination(
        tables.start_tick_archive(topic.stream, output, errors_path, run)
    )
    archived_df = FolderTable(spark, output).read().select("trade_date", "close_price")
    assert_rows_equal(archived_df, [(day(9), 1.0), (day(9), 2.0), (day(20), None)])
    rejected_df = FolderTable(spark, errors_path).read()
    assert_rows_equal(
        rejected_df,
        [(7, MALFORMED_JSON, "malformed"), (7, no_company_payload, "no_company")],
    )


def test_landing_files_are_ingested_once_even_with_new_checkpoint(
    spark, tmp_path, output, run
):
    company_dir = tmp_path / "landing" / "online" / "A"
    quarantine_path = f"{tmp_path}/bad"
    company_dir.mkdir(parents=True)

    def write_and_ingest(time: str, run_config: Run):
        (company_dir / f"2024-01-09T{time}:00.csv").write_text(
            make_landing_file("", make_csv_line(time), "cut")["file_text"]
        )
        stream_df = stream_landing_folder(spark, f"{tmp_path}/landing")
        await_query_termination(
            landing.start_landing_ingestion(
                stream_df, output, quarantine_path, run_config
            )
        )

    write_and_ingest("10:00", run)
    delete_last_commit(run)
    write_and_ingest("10:01", run)
    write_and_ingest("10:02", Run(f"{tmp_path}/another"))
    times = [at(f"10:0{minute}") for minute in range(3)]
    assert_rows_equal(
        FolderTable(spark, output).read().select("company", "tick_time"),
        [("A", time) for time in times],
    )
    ledger_df = read_ledger(spark, output).drop("file_path", "merged")
    assert_rows_equal(ledger_df, [("partial", 1, 1, time, time) for time in times])
    assert FolderTable(spark, quarantine_path).read().count() == 3


def test_media_aggregates_ignore_late_duplicate_articles(
    spark, rules, feed, tmp_path, output, run
):
    feed.deliver(
        item("Alpha: great"),
        item("Beta", feed_day=day(30)),
        item("Alpha", feed_day=None),
    )
    await_query_termination(
        tables.start_media_aggregates(
            feed.stream, rules, f"{tmp_path}/mentions", output, run
        )
    )
    delete_last_commit(run)
    feed.deliver(item("Alpha: great", fetched_at=at("2025-01-01")), item("Alpha: bad"))
    await_query_termination(
        tables.start_media_aggregates(
            feed.stream, rules, f"{tmp_path}/mentions", output, run
        )
    )
    expected = [("A", day(9), 2, 0.25), ("B", day(30), 1, 0.0), ("B2", day(30), 1, 0.0)]
    assert_rows_equal(FolderTable(spark, output).read(), expected)


def test_hourly_join_emits_only_hours_with_ticks_and_news(
    spark, rules, topic, feed, output, run
):
    def run_and_read_output():
        await_query_termination(
            tables.start_hourly_news_join(topic.stream, feed.stream, rules, output, run)
        )
        return tables.read_output(spark, output)

    topic.send(
        payload("09:00", low=1, high=2),
        payload("09:00", "B"),
        MALFORMED_JSON,
        arrival="12:59",
    )
    assert run_and_read_output().isEmpty()
    topic.send(payload("09:00", high=5))
    feed.deliver(
        item("Alpha: great"),
        item("Alpha: great"),
        item("Alpha: bad"),
        item("Beta", fetched_at=at("13:00")),
    )
    expected = [("A", at("12:00"), 2, 1.0, 5.0, 3, 0.5)]
    assert_rows_equal(run_and_read_output(), expected)
    delete_last_commit(run)
    assert_rows_equal(run_and_read_output(), expected)


def test_pre_epoch_ticks_are_not_dropped_as_late(spark, topic, tmp_path, output, run):
    sink = JsonLinesFolder(output)
    sessions_path = f"{tmp_path}/sessions"
    times = ["0001-01-01 00:01", "1969-12-31 23:58"]
    topic.send(*map(payload, [*times, "10:00"]))
    await_query_termination(
        windows.start_window_stats(topic.stream, sink, run.part("windows"))
    )
    window_starts_df = windows.decode_windows(sink.read(spark)).selectExpr(
        "string(window_start)"
    )
    assert_rows_equal(
        window_starts_df, [("0001-01-01 00:00:00",), ("1969-12-31 23:55:00",)]
    )
    await_query_termination(
        windows.start_feed_sessions(topic.stream, sessions_path, run.part("sessions"))
    )
    assert_rows_equal(
        spark.read.parquet(sessions_path).selectExpr("string(first_time)"),
        [(f"{time}:00",) for time in times],
    )


def test_online_loader_persists_watermarks_across_restart(spark, tmp_path, run):
    polls = FileStreamSource(spark, tmp_path, "quote_polls")
    state_path = f"{tmp_path}/marks"
    landing_dir = tmp_path / "landing"
    tickers_df = make_df(spark, "company string", [("UNPOLLED",)])

    def load_and_get_mtimes(*quotes):
        polls.deliver(*quotes)
        await_query_termination(
            landing.start_online_loader(
                polls.stream, tickers_df, state_path, str(landing_dir), run
            )
        )
        return get_data_file_mtimes(landing_dir)

    initial_mtimes = load_and_get_mtimes(make_quote("16:00", "09:59"))
    delete_last_commit(run)
    final_mtimes = load_and_get_mtimes(
        make_quote("16:05", "09:59", 5.0), make_quote("16:05", "10:01", 2.0)
    )
    assert initial_mtimes.items() < final_mtimes.items()
    lines = [
        (landing_dir / name).read_text().splitlines()[1:]
        for name in sorted(final_mtimes)
    ]
    assert lines == [
        ["2024-01-09 15:59:00,,,,1.0,,,"],
        ["2024-01-09 16:01:00,,,,2.0,,,"],
    ]
    assert_rows_equal(
        read_watermarks(spark, state_path),
        [("A", "2024-01-09 16:01:00"), ("UNPOLLED", "1000-01-01 00:00:00")],
    )


@pytest.mark.parametrize(
    ("shift", "hour"), [(quote_operators.TICK_CLOCK_SHIFT, 15), (None, 14)]
)
def test_online_loader_reads_and_parses_each_quote_once(
    spark, tmp_path, monkeypatch, output, run, shift, hour
):
    polls = FileStreamSource(spark, tmp_path, "quote_polls")
    state_path = f"{tmp_path}/marks"
    rows = [
        make_quote("16:00", "09:58"),
        make_quote("16:05", "09:58"),
        make_quote("16:05", "09:59"),
    ]
    # Synthetic quote with an unparseable timestamp.
    rows.append(make_quote("16:05", "no time at all", company="B"))
    polls.deliver(*rows)
    parse_count = count_processed_values(
        spark, monkeypatch, quote_operators, "quoted_wall_clock"
    )
    query = landing.start_online_loader(
        polls.stream, None, state_path, f"{tmp_path}/landing", run, shift, log=output
    )
    await_query_termination(query)
    loaded_df = FolderTable(spark, output).read().select("polled_at", "tick_time")
    assert_rows_equal(
        loaded_df, [(at("16:00"), at(f"{hour}:58")), (at("16:05"), at(f"{hour}:59"))]
    )
    assert_rows_equal(
        read_watermarks(spark, state_path),
        [("A", f"2024-01-09 {hour}:59:00"), ("B", quote_operators.NEVER_LOADED)],
    )
    assert (
        parse_count.value
        == sum(progress.numInputRows for progress in query.recentProgress)
        == len(rows)
    )


def count_scanned_rows(spark, query) -> int:
    """Return the total input records read by the Spark jobs of one streaming query run."""
    sc = spark.sparkContext
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(str(query.runId)))
    return sum(
        store.lastStageAttempt(stage).inputRecords()
        for stage in {n for job in jobs for n in job.stageIds}
    )


@pytest.mark.parametrize("rules", [100], indirect=True)
@pytest.mark.parametrize("job", ["bars", "archive", "media", "hours", "watch"])
def test_rows_scanned_per_micro_batch_do_not_grow_with_daily_volume(
    spark, rules, topic, feed, tmp_path, output, run, job
):
    file_source = FileStreamSource(spark, tmp_path, "tick_files")
    aux_path = f"{tmp_path}/aside"
    start_query = {
        "bars": lambda: tables.start_daily_bars(topic.stream, output, run),
        "archive": lambda: tables.start_tick_archive(
            topic.stream, output, aux_path, run
        ),
        "media": lambda: tables.start_media_aggregates(
            feed.stream, rules, aux_path, output, run
        ),
        "hours": lambda: tables.start_hourly_news_join(
            topic.stream, feed.stream, rules, output, run
        ),
        "watch": lambda: landing.start_landing_ingestion(
            file_source.stream, output, aux_path, run
        ),
    }[job]
    scanned_counts = []
    for minute in range(4):
        times = [f"10:{minute:02}:{second:02}" for second in range(60)]
        topic.send(*map(payload, times))
        feed.deliver(*(item("Alpha", time) for time in times))
        file_source.deliver(
            *(
                make_landing_file(
                    f"online/{time[-2:]}/{at(time)}.csv", make_csv_line(time)
                )
                for time in times
            )
        )
        query = start_query()
        await_query_termination(query)
        assert not query.lastProgress.stateOperators
        scanned_counts.append(count_scanned_rows(spark, query))
    assert 60 <= scanned_counts[-1] < scanned_counts[1] + 60
