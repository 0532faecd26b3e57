"""Tests for table storage, table readers and scratch tables."""

import datetime as dt
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    at,
    get_data_file_mtimes,
    day,
    fail,
    make_df,
)
from tickpress import files, schemas
from tickpress.session import materialize, scratch_scope, settings, get_checkpoint_dir
from tickpress.sinks.tables import FolderTable, open_table, read_table_with_recovery
from tickpress.sources.config import read_dictionary, read_tickers
from tickpress.sources.tables import read_table

SCHEMA = "amount bigint, day date, code string"
PARTITION_COLUMNS = ("day", "code")


@pytest.fixture(params=["folder", "catalog"])
def stored(spark, tmp_path, request):
    yield open_table(
        spark,
        f"{tmp_path}/table" if request.param == "folder" else "amounts",
        PARTITION_COLUMNS,
    )
    spark.sql("DROP TABLE IF EXISTS amounts")


def test_partition_values_round_trip(spark, stored):
    rows = [
        (1, day(1), code)
        for code in ["007", "7", "a", "A", "x==y", "a/b c%2F", "", None]
    ] + [(2, None, "a")]
    for expected in (rows, rows[:2], []):
        stored.overwrite(make_df(spark, SCHEMA, expected))
        assert stored.read().dtypes == [
            ("amount", "bigint"),
            ("day", "date"),
            ("code", "string"),
        ]
        assert_rows_equal(stored.read(), expected)


def test_replace_partitions_and_replace_day(spark, stored):
    stored.replace_partitions(
        make_df(spark, SCHEMA, [(1, day(1), "a"), (1, day(2), "a"), (1, day(2), "b")])
    )
    stored.replace_partitions(make_df(spark, SCHEMA, [(2, day(2), "b")]))
    assert_rows_equal(
        stored.read(), [(1, day(1), "a"), (1, day(2), "a"), (2, day(2), "b")]
    )
    stored.replace_day(make_df(spark, SCHEMA, [(3, day(2), "c")]), day(2))
    assert_rows_equal(stored.read(), [(1, day(1), "a"), (3, day(2), "c")])
    stored.replace_day(make_df(spark, SCHEMA, []), day(2))
    assert_rows_equal(stored.read(), [(1, day(1), "a")])


@pytest.fixture
def by_day(spark, tmp_path):
    table = FolderTable(spark, str(tmp_path), ("day",))
    table.overwrite(
        make_df(spark, SCHEMA, [(1, day(1), "a"), (1, day(2), "a"), (1, day(2), None)])
    )
    return table


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path, by_day):
    original_mtimes = get_data_file_mtimes(tmp_path / f"day={day(1)}")
    by_day.upsert(
        make_df(spark, SCHEMA, [(2, day(2), None), (2, day(3), "a")]), ["day", "code"]
    )
    assert_rows_equal(
        by_day.read(),
        [(1, day(1), "a"), (1, day(2), "a"), (2, day(2), None), (2, day(3), "a")],
    )
    assert get_data_file_mtimes(tmp_path / f"day={day(1)}") == original_mtimes
    assert not get_data_file_mtimes(tmp_path / "_pending")


def test_upsert_handles_extreme_and_null_dates(spark, by_day):
    dates = ["0001-01-01", "1582-10-10", "+10000-01-01", None]
    for code in "ab":
        updates_df = make_df(
            spark,
            "amount bigint, day string, code string",
            [(7, date, code) for date in dates],
        )
        by_day.upsert(
            updates_df.withColumn("day", F.col("day").cast("date")), ["day", "code"]
        )
    assert_rows_equal(
        by_day.read().filter("amount = 7").select(F.col("day").cast("string")),
        zip(dates * 2),
    )


def test_failed_rewrite_preserves_existing_rows(by_day):
    original_rows = by_day.read().collect()
    with pytest.raises(Exception, match="breakdown"):
        by_day.rewrite(
            by_day.read().withColumn(
                "amount", F.raise_error("breakdown").cast("bigint")
            )
        )
    by_day.prepare_update()
    assert_rows_equal(by_day.read(), original_rows)


def test_interrupted_partition_swap_is_recovered_once(
    spark, tmp_path, by_day, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(FolderTable, "_swap_in", fail)
        by_day.upsert(make_df(spark, SCHEMA, [(2, day(2), "a")]), ["code"])
    # Simulate the worst-case crash: the old partition is deleted, but the new one is not in place yet.
    for file in (tmp_path / f"day={day(2)}").iterdir():
        file.unlink()
    assert_rows_equal(
        by_day.read(), [(1, day(1), "a"), (1, day(2), None), (2, day(2), "a")]
    )
    assert (
        read_table_with_recovery(spark, by_day.path, {"amount": "bigint"}).count() == 3
    )
    for amount, code in [(3, "b"), (4, "c")]:
        by_day.upsert(make_df(spark, SCHEMA, [(amount, day(2), code)]), ["code"])
    assert_rows_equal(
        by_day.read_partitions([day(2)]).drop("day"),
        [(1, None), (2, "a"), (3, "b"), (4, "c")],
    )


def test_read_after_interrupted_rewrite_returns_all_rows_with_new_schema(
    spark, stored, monkeypatch
):
    stored.overwrite(make_df(spark, SCHEMA, [(1, day(1), ""), (2, None, None)]))
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(
            type(stored),
            "_record" if isinstance(stored, FolderTable) else "_save",
            fail,
        )
        stored.rewrite(stored.read().select(F.lit(7).alias("more"), "*"))
    for _ in range(2):
        assert_rows_equal(stored.read(), [(7, 1, day(1), ""), (7, 2, None, None)])
        stored.prepare_update()


@pytest.mark.parametrize("whole_writes", [(0, 0), (0, 1), (1, 0), (1, 1)])
def test_record_is_readable_after_partial_writes(
    spark, tmp_path, monkeypatch, whole_writes
):
    path = f"{tmp_path}/record.json"
    original_write = files.write_text
    files.write_record(spark, path, {"step": 1})

    def write_partial_and_fail(session, target, text):
        original_write(session, target, text[:4])
        fail()

    for count in whole_writes:
        step, writers = files.read_record(spark, path)["step"], iter(
            [original_write] * count + [write_partial_and_fail]
        )
        monkeypatch.setattr(
            files, "write_text", lambda *args, writers=writers: next(writers)(*args)
        )
        with pytest.raises(RuntimeError):
            files.write_record(spark, path, {"step": step + 1})
        assert files.read_record(spark, path)["step"] in (step, step + 1)


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(1))
    with scratch_scope():
        inner_files = materialize(spark.range(1)).inputFiles()
    assert outer_df.count() == 1 and not any(
        files.exists(spark, path) for path in inner_files
    )


def test_uncommitted_output_of_killed_job_is_not_published(spark, tmp_path, by_day):
    uncommitted_dir = (
        tmp_path
        / "_temporary"
        / "0"
        / "task_202401010000_0001_m_000000"
        / f"day={day(3)}"
    )
    uncommitted_dir.mkdir(parents=True)
    pq.write_table(
        pa.table({"amount": [5], "code": ["a"]}), uncommitted_dir / "part-00000.parquet"
    )
    for _ in range(2):
        by_day.append_missing(
            make_df(spark, SCHEMA, [(5, day(3), "a")]), ["day", "code"]
        )
    assert_rows_equal(by_day.read_partitions([day(3)]), [(5, day(3), "a")])


def test_overwrite_rejects_directory_with_non_table_files(spark, tmp_path, by_day):
    (tmp_path / "documents").mkdir()
    (tmp_path / "documents" / "letter.txt").write_text("keep me")
    for directory in (tmp_path, tmp_path / "documents"):
        with pytest.raises(ValueError, match="is not a table"):
            FolderTable(spark, str(directory)).overwrite(spark.range(1))
    assert (tmp_path / "documents" / "letter.txt").read_text() == "keep me"


def test_read_table_normalizes_column_names_and_types(spark, tmp_path):
    schema = "Company string, Date string, Time timestamp, Open string, High double, Low double, Close double"
    row = (
        "0700",
        "2024-01-09",
        at("10:00").replace(tzinfo=dt.UTC),
        "1.5",
        2.0,
        1.0,
        1.0,
    )
    make_df(spark, schema, [row]).write.partitionBy("Date", "Company").parquet(
        f"{tmp_path}/ticks"
    )
    ticks_df = read_table(spark, f"{tmp_path}/ticks", schemas.TICK_PRICES)
    assert_rows_equal(ticks_df, [("0700", day(9), at("10:00"), 1.5, 2.0, 1.0, 1.0)])
    with pytest.raises(ValueError, match="volume, dividends, stock_splits"):
        read_table(spark, f"{tmp_path}/ticks", schemas.TICKS)


def test_yaml_values_are_read_as_strings(spark, tmp_path):
    pytest.importorskip("yaml")
    (tmp_path / "aliases.yaml").write_text("NO: NO\n0700.HK: 0700_HK\n")
    (tmp_path / "tickers.yaml").write_text("- ON\n- 0700\n")
    aliases_df = read_dictionary(spark, f"{tmp_path}/aliases.yaml", "company_aliases")
    assert_rows_equal(aliases_df, [("NO", "NO"), ("0700.HK", "0700_HK")])
    assert_rows_equal(
        read_tickers(spark, f"{tmp_path}/tickers.yaml"), [("ON",), ("0700",)]
    )
    with pytest.raises(ValueError, match="mapping"):
        read_dictionary(spark, f"{tmp_path}/tickers.yaml", "company_aliases")


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    paths = materialize(spark.range(3)).inputFiles()
    assert paths and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in paths
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)


def test_settings_are_restored_after_failure(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxRecordsPerFile": "1",
    }
    with pytest.raises(RuntimeError), settings(spark, overrides):
        fail()
    assert [spark.conf.get(key, None) for key in overrides] == ["8", None]
