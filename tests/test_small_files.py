"""Test that jobs with one file per company or company-day do not need a driver call or a task per file."""

import os
from contextlib import contextmanager
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import (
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
    make_quote,
    table,
    tick,
)
from tickpress import files, mounted, schemas
from tickpress.operators.articles import enrich_articles
from tickpress.plans import chains, loaders, market
from tickpress.plans.rebuild import rebuild_tables
from tickpress.session import settings
from tickpress.sinks import landing as landing_sink
from tickpress.sinks.tables import open_table
from tickpress.sources.landing import read_landing_folder
from tickpress.sources.messages import JsonLinesFolder
from tickpress.sources.tables import stream_table
from tickpress.streaming.landing import start_online_loader
from tickpress.streaming.running import Run, await_query_termination

# Synthetic tickers for the tests.
COMPANIES = [f"C{number}" for number in range(150)]
EDGE_CASE_COMPANIES = [
    "BRK/B",
    "A%2FB",
    "company=A",
    "_x",
    "..",
    "",
    "a b:c*",
    "007",
    "x+y",
    "[^{'\"#?\\\t\n}]",
]


@pytest.fixture
def quotes(spark):
    return table(
        spark,
        "quote_polls",
        [make_quote("16:00", "09:59", company=name) for name in COMPANIES],
    )


@pytest.fixture
def moved_by_driver(monkeypatch):
    """Record the target directories of file moves performed on the driver."""
    target_dirs, original_move = [], files.move_new
    monkeypatch.setattr(
        files,
        "move_new",
        lambda *args: (target_dirs.append(args[2]), original_move(*args)),
    )
    return target_dirs


@contextmanager
def unmounted():
    """Treat every path as unmounted, forcing access through the Hadoop FileSystem API."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(mounted, "mounted_path", lambda spark, path: None)
        yield


def read_file_contents(directory):
    return {
        name: (directory / name).read_bytes()
        for name in get_data_file_mtimes(directory)
    }


def test_executor_backfill_output_matches_spark_csv_writer(
    spark, tmp_path, moved_by_driver
):
    close_prices = [None, float("nan"), float("-inf"), 1e-9, 2.5, 2.5, 1e22]
    bar_times = [
        f"{day(number)} 10:0{minute}:00-05:00" for number in (8, 9) for minute in (1, 0)
    ]
    rows = [
        make_quote("2024-01-11", bar_time, close, name)
        for bar_time in bar_times
        for close in close_prices
        for name in EDGE_CASE_COMPANIES
    ]

    def run_backfill(dir_name):
        loaders.backfill(
            table(spark, "quote_polls", rows),
            day(10),
            f"{tmp_path}/marks",
            f"{tmp_path}/{dir_name}",
        )
        return read_file_contents(tmp_path / dir_name)

    with unmounted():
        expected = run_backfill("hadoop")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        assert run_backfill("in tasks") == expected and len(expected) == 2 * len(
            EDGE_CASE_COMPANIES
        )
    assert f"{tmp_path}/in tasks/history" not in moved_by_driver


def test_commit_is_idempotent_and_does_not_overwrite_files(spark, tmp_path):
    files_df = make_df(spark, "file string", [("A/1.csv",), ("B/1.csv",)])
    staging_dir = f"{tmp_path}/stage"
    mounted.stage_files(
        files_df, staging_dir, lambda batches, stream: stream.write(b"new")
    )
    (tmp_path / "landed" / "A").mkdir(parents=True)
    (tmp_path / "landed" / "A" / "1.csv").write_text("old")
    for _ in range(2):
        mounted.commit_staged_files(spark, staging_dir, f"{tmp_path}/landed")
        assert read_file_contents(tmp_path / "landed") == {
            "A/1.csv": b"old",
            "B/1.csv": b"new",
        }


def test_commit_does_not_look_up_files_in_missing_directories(
    spark, quotes, tmp_path, monkeypatch
):
    def exists(path):
        return os.path.basename(path) in os.listdir(os.path.dirname(path))

    os_path_stub = SimpleNamespace(exists=exists, dirname=os.path.dirname)
    monkeypatch.setattr(
        mounted,
        "os",
        SimpleNamespace(path=os_path_stub, makedirs=os.makedirs, rename=os.rename),
    )
    loaders.load_increment(quotes, f"{tmp_path}/marks", str(tmp_path))
    assert sorted(
        map(os.path.dirname, get_data_file_mtimes(tmp_path / "online"))
    ) == sorted(COMPANIES)


def test_directory_name_is_computed_once_per_company_per_load(
    spark, tmp_path, monkeypatch
):
    value_counter = count_processed_values(
        spark, monkeypatch, landing_sink, "company_folder"
    )
    rows = [
        make_quote("20:00", f"09:{minute:02}", company=name)
        for minute in range(30)
        for name in ("A", "BRK/B")
    ]
    loaders.load_increment(
        table(spark, "quote_polls", rows), f"{tmp_path}/marks", str(tmp_path)
    )
    line_counts = {
        os.path.dirname(name): text.count(b"\n")
        for name, text in read_file_contents(tmp_path / "online").items()
    }
    assert line_counts == {"A": 31, "company=BRK%2FB": 31} and value_counter.value == 2


@contextmanager
def no_task_per_company(spark):
    """Assert that every stage run within the block has fewer tasks than there are companies."""
    jvm_context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    first_job_id = jvm_context.dagScheduler().numTotalJobs()
    yield
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(
        tracker.getJobInfo,
        range(first_job_id, jvm_context.dagScheduler().numTotalJobs()),
    )
    assert max(
        tracker.getStageInfo(stage_id).numTasks
        for job in jobs
        for stage_id in job.stageIds
    ) < len(COMPANIES)


def test_sync_history_avoids_task_per_company(spark, quotes, tmp_path):
    paths = [f"{tmp_path}/{name}" for name in ("marks", "landing", "history", "bad")]
    with no_task_per_company(spark):
        chains.sync_history(quotes, day(10), *paths, Run(f"{tmp_path}/run"))
    assert_rows_equal(spark.read.parquet(paths[2]).select("company"), zip(COMPANIES))


def test_executor_file_listing_matches_spark_text_reader(spark, tmp_path):
    included = [
        "online/A/1.csv",
        "history/company=A%2FB/a b+c.csv",
        "history/_k=v/1.csv",
        "online/A/deep/er/1.csv",
    ]
    excluded = [
        "online/_pending/1/1.csv",
        "online/A/.1.csv",
        "online/A/_1.csv",
        "online/A/1.csv.tmp",
    ]
    for name in [*included, *excluded]:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        # Deliberately invalid UTF-8.
        (tmp_path / name).write_bytes(b"Time\r\n\xff" + name.encode())
    (tmp_path / "online" / "A" / "empty.csv").touch()

    def read_landing_files():
        return read_landing_folder(spark, f"{tmp_path}/").withColumn(
            "file_text", F.hex("file_text")
        )

    with unmounted():
        expected = read_landing_files().collect()
    result_df = read_landing_files()
    assert_rows_equal(result_df, expected)
    assert len(expected) == len(included) and not any(
        name.endswith(".csv") for name in result_df.inputFiles()
    )


def assert_small_partitions_round_trip(spark, location):
    target_table = open_table(spark, location, ["day", "code"], small_partitions=True)
    rows = [(1, day(1), code) for code in [*EDGE_CASE_COMPANIES, None]] + [
        (number, None, "a") for number in range(500)
    ]
    for input_rows in (rows, rows[:2], []):
        with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "60"}):
            target_table.overwrite(
                make_df(spark, "amount bigint, day date, code string", input_rows)
            )
        assert_rows_equal(target_table.read(), input_rows)
    target_table.overwrite(make_df(spark, "amount bigint, day date, code string", rows))
    updated_rows = [(amount + 1, *partition) for amount, *partition in rows]
    target_table.replace_partitions(
        make_df(spark, "amount bigint, day date, code string", updated_rows)
    )
    assert_rows_equal(target_table.read(), updated_rows)


def test_catalog_table_round_trips_and_replaces_small_partitions(spark):
    assert_small_partitions_round_trip(spark, "small_amounts")


def test_joined_catalog_table_avoids_task_per_company(spark, rules, tmp_path):
    ticks_df = table(
        spark,
        "tick_history",
        [tick("10:00", company=name) for name in ["A", *COMPANIES]],
    )
    enriched_df = enrich_articles(
        table(spark, "rss_items", [item("Alpha")]), rules.matcher, rules.scorer
    )
    with no_task_per_company(spark):
        joined_table = market.write_joined(
            ticks_df, enriched_df, rules.aliases, "many_bars"
        )
        market.write_aggregates(
            joined_table.read(), f"{tmp_path}/media", f"{tmp_path}/financial"
        )
    assert spark.sql("SHOW PARTITIONS many_bars").count() == len(COMPANIES) + 1
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/financial").select("company"),
        zip(["A", *COMPANIES]),
    )


def test_tick_pipeline_avoids_task_per_company(spark, quotes, tmp_path):
    topic = JsonLinesFolder(f"{tmp_path}/topic")
    sink = JsonLinesFolder(f"{tmp_path}/sink")
    run = Run(f"{tmp_path}/run")
    with no_task_per_company(spark):
        chains.run_tick_pipeline(
            quotes,
            f"{tmp_path}/marks",
            f"{tmp_path}/landing",
            topic,
            sink,
            run,
            rehearse_retry=True,
        )
    assert topic.read(spark).count() == len(COMPANIES)


def test_executors_resume_partially_committed_increment(
    spark, quotes, tmp_path, monkeypatch, moved_by_driver
):
    state_dir = f"{tmp_path}/marks"
    online_dir = tmp_path / "online"
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(loaders, "release_landing_files", fail)
        loaders.load_increment(quotes, state_dir, str(tmp_path))
    [staging_dir] = online_dir.glob("_pending/*/files")
    for staged_name, target_name in spark.read.parquet(
        f"{staging_dir}/manifest"
    ).collect()[::2]:
        os.renames(staging_dir / staged_name, online_dir / target_name)
    mtimes_before_retry = get_data_file_mtimes(online_dir)
    assert loaders.load_increment(quotes, state_dir, str(tmp_path)).isEmpty()
    assert (
        mtimes_before_retry.items() < get_data_file_mtimes(online_dir).items()
        and str(online_dir) not in moved_by_driver
    )
    assert sorted(path.parent.name for path in online_dir.rglob("*.csv")) == sorted(
        COMPANIES
    )


def test_streaming_loader_commits_files_on_executors(
    spark, quotes, tmp_path, moved_by_driver
):
    quotes.write.parquet(f"{tmp_path}/polls")
    polls_stream = stream_table(
        spark, f"{tmp_path}/polls", schemas.TABLES["quote_polls"]
    )
    state_dir = f"{tmp_path}/marks"
    await_query_termination(
        start_online_loader(
            polls_stream, None, state_dir, str(tmp_path), Run(f"{tmp_path}/run")
        )
    )
    assert (
        len(get_data_file_mtimes(tmp_path / "online")) == len(COMPANIES)
        and f"{tmp_path}/online" not in moved_by_driver
    )
    assert_rows_equal(
        loaders.read_watermarks(spark, state_dir),
        [(name, str(at("15:59"))) for name in COMPANIES],
    )


def test_folder_table_round_trips_and_replaces_small_partitions(spark, tmp_path):
    assert_small_partitions_round_trip(spark, f"{tmp_path}/table")


def test_rebuild_writes_smaller_file_than_spark_for_bar_without_news(
    spark, rules, tmp_path
):
    landing_files_df = table(
        spark,
        "tick_files",
        [make_landing_file("online/Z/1.csv", make_csv_line("10:00"))],
    )
    inputs = (
        landing_files_df,
        table(spark, "tick_history", [tick("10:00")]),
        table(spark, "rss_items", [item("Alpha")]),
        rules,
    )
    with unmounted():
        expected = rebuild_tables(*inputs, f"{tmp_path}/hadoop", "full")
    assert_rows_equal(rebuild_tables(*inputs, f"{tmp_path}/tasks", "full"), expected)
    [hadoop_file], [mounted_file] = (
        (tmp_path / name).glob("joined/*/*=Z/part-*") for name in ("hadoop", "tasks")
    )
    assert mounted_file.stat().st_size < 0.75 * hadoop_file.stat().st_size


def test_joined_table_partition_layout_matches_spark_parquet_writer(
    spark, rules, tmp_path
):
    ticks_df = table(
        spark,
        "tick_history",
        [tick("10:00", company=name) for name in ["A", None, *EDGE_CASE_COMPANIES]],
    )
    enriched_df = enrich_articles(
        table(spark, "rss_items", [item("Alpha")]), rules.matcher, rules.scorer
    )
    hadoop_dir = tmp_path / "hadoop"
    mounted_dir = tmp_path / "tasks"
    with unmounted():
        market.write_joined(ticks_df, enriched_df, rules.aliases, str(hadoop_dir))
    market.write_joined(ticks_df, enriched_df, rules.aliases, str(mounted_dir))
    assert sorted(os.listdir(mounted_dir)) == sorted(os.listdir(hadoop_dir))
    assert sorted(map(os.path.dirname, get_data_file_mtimes(mounted_dir))) == sorted(
        map(os.path.dirname, get_data_file_mtimes(hadoop_dir))
    )
    assert not any(
        b"parquet-mr" in content for content in read_file_contents(mounted_dir).values()
    )
    result_df, expected_df = (
        spark.read.parquet(str(directory)) for directory in (mounted_dir, hadoop_dir)
    )
    assert result_df.schema == expected_df.schema
    assert_rows_equal(result_df, expected_df)


def test_small_partitions_are_pruned_without_partition_discovery(spark, tmp_path):
    target_table = open_table(
        spark, str(tmp_path), ["day", "code"], small_partitions=True
    )
    rows = [(1, day(1), "a/b"), (2, day(1), "c"), (3, day(2), "a/b")]
    target_table.overwrite(make_df(spark, "amount bigint, day date, code string", rows))
    for path in [
        *tmp_path.glob("*/code=c/part-*"),
        *tmp_path.glob(f"day={day(2)}/*/part-*"),
    ]:
        path.write_text("Damage made up for the test: opening this file would fail.")
    result_df = target_table.read().filter(
        (F.col("day") == day(1)) & (F.col("code") == "a/b")
    )
    assert_rows_equal(result_df, rows[:1])
    assert (
        result_df._jdf.queryExecution()
        .analyzed()
        .collectLeaves()
        .head()
        .relation()
        .partitionSchema()
        .isEmpty()
    )
