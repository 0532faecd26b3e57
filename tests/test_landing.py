"""Tests for the jobs that process landing-zone CSV files. The malformed files and lines are synthetic."""

import os

import pytest

from tests.support import (
    assert_rows_equal,
    at,
    make_csv_line,
    get_data_file_mtimes,
    day,
    fail,
    make_landing_file,
    table,
    tick,
)
from tickpress import files
from tickpress.operators.landing import build_file_ledger, parse_landing_lines
from tickpress.operators.messages import decode_messages
from tickpress.plans import landing
from tickpress.sinks import tables
from tickpress.sinks.tables import FolderTable
from tickpress.sources.landing import read_landing_folder
from tickpress.sources.messages import JsonLinesFolder

FILES = [
    make_landing_file(
        "online/A/1.csv",
        "x, 2.5 ,2024-01-09 10:00:00,7\r",
        "\r",
        "Extra,Close,Time,Volume\r",
        ",n/a,2024-01-09 10:01:00,7.5\r",
        "x,3,2024-01-09 10:0",
        header="Extra,Close,Time,Volume\r",
    ),
    make_landing_file("history/b.X/1.csv", make_csv_line("11:00")),
    make_landing_file("history/A/bad.csv", "nothing to see"),
    make_landing_file("history/A/header.csv"),
    {"file_path": "history/A/empty.csv", "file_text": ""},
    *(
        make_landing_file(path, make_csv_line("12:00"))
        for path in ("online/A/2.csv.tmp", "online/2.csv", "other/A/2.csv")
    ),
]


def make_tick_files_df(spark, *rows):
    return table(spark, "tick_files", rows)


def test_ingest_parses_by_file_header_and_loads_each_line_once(spark, tmp_path):
    for landed_files in (FILES[:1], FILES):
        stored_df = landing.ingest(
            make_tick_files_df(spark, *landed_files),
            f"{tmp_path}/ticks",
            f"{tmp_path}/bad",
        ).read()
    expected = [
        ("A", 2, at("10:00"), None, 2.5, 7),
        ("A", 5, at("10:01"), None, None, None),
    ]
    expected += [("b.X", 2, at("11:00"), 1.0, 1.0, 1)]
    assert_rows_equal(
        stored_df.select(
            "company", "line_no", "tick_time", "open_price", "close_price", "volume"
        ),
        expected,
    )
    assert (tmp_path / "ticks" / "trade_date=2024-01-09").is_dir()
    expected_errors = [
        ("online/A/1.csv", 4, "unreadable_time"),
        ("online/A/1.csv", 6, "wrong_cell_count"),
    ]
    expected_errors += [("history/A/bad.csv", 2, "wrong_cell_count")]
    assert_rows_equal(
        FolderTable(spark, f"{tmp_path}/bad")
        .read()
        .select("file_path", "line_no", "problem"),
        expected_errors,
    )


def test_ledger_lists_every_file(spark):
    files_df = make_tick_files_df(spark, *FILES)
    expected = [
        ("partial", 2, 2, at("10:00"), at("10:01")),
        ("loaded", 1, 0, at("11:00"), at("11:00")),
    ]
    expected += [("rejected", 0, 1, None, None), *[("empty", 0, 0, None, None)] * 2]
    expected += [("ignored", 0, 0, None, None)] * 3
    assert_rows_equal(
        build_file_ledger(files_df, parse_landing_lines(files_df)).drop("file_path"),
        expected,
    )


def test_reads_landing_folder_with_timestamp_file_names(spark, tmp_path):
    names = [
        "online/7426.XA/2024-01-09T10:00:00.csv",
        "history/A B+C%/2024-01-09T10:00:00.csv",
    ]
    for name in [*names, f"{names[0]}.tmp"]:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("Time\n")
    assert_rows_equal(
        read_landing_folder(spark, str(tmp_path)),
        [(name, "Time\n", name.split("/")[1]) for name in names],
    )


def test_publish_serializes_csv_fields_as_strings(spark, tmp_path):
    topic = JsonLinesFolder(f"{tmp_path}/topic")
    quoted_ticker_file = make_landing_file('online/É"/1.csv', f"{at('09:00')},1,,,,,,")
    sent_df = landing.publish(
        make_tick_files_df(spark, *FILES, quoted_ticker_file), topic, f"{tmp_path}/bad"
    )
    assert {row.payload for row in sent_df.collect()} == {
        '{"volume":"7","company_name":"A","time":"2024-01-09 10:00:00","close":" 2.5 "}',
        '{"volume":"7.5","company_name":"A","time":"2024-01-09 10:01:00","close":"n/a"}',
        '{"company_name":"É\\"","time":"2024-01-09 09:00:00","open":"1"}',
    }
    received_df = decode_messages(topic.read(spark)).select("company_name", "tick_time")
    assert_rows_equal(
        received_df, [("A", at("10:00")), ("A", at("10:01")), ('É"', at("09:00"))]
    )
    assert FolderTable(spark, f"{tmp_path}/bad").read().count() == 2


@pytest.fixture
def history(spark, tmp_path):
    ticks = [
        tick("10:00", 1.0),
        tick("10:00", 2.0),
        tick("10:00", 3.0, None),
        *[tick("2024-01-02 10:00", 4.0)] * 2,
    ]
    mispartitioned_ticks = [
        tick("10:01", 5.0, trade_date=day(8)),
        tick("10:01", 5.0, trade_date=None),
    ]
    history_table = landing.open_history_table(spark, str(tmp_path))
    history_table.overwrite(table(spark, "tick_history", ticks + mispartitioned_ticks))
    return history_table


CORRECTIONS = [
    make_landing_file(
        "online/A/1.csv",
        make_csv_line("10:00", 10),
        make_csv_line("10:01", 11),
        make_csv_line("10:02", 12),
    ),
    make_landing_file(
        "history/A/2.csv",
        make_csv_line("10:00", 20),
        make_csv_line("10:00", 21),
        make_csv_line("10:01", 22),
    ),
    make_landing_file("online/A/2.csv", make_csv_line("10:01", "")),
]
EXPECTED_MERGED = [
    (day(9), 21.0, "updated"),
    (day(9), None, "updated"),
    (day(9), 12.0, "inserted"),
    (day(9), 3.0, "kept"),
]
EXPECTED_MERGED += [(day(2), 4.0, "kept")] * 2


def test_merge_upserts_latest_record_across_partitions(spark, tmp_path, history):
    mtimes_before = get_data_file_mtimes(tmp_path / f"trade_date={day(2)}")
    outcomes_df = landing.merge_into_history(
        make_tick_files_df(spark, *CORRECTIONS), history.path
    )
    merged_df = landing.read_history_with_outcomes(outcomes_df, history.path)
    assert_rows_equal(
        merged_df.select("trade_date", "close_price", "outcome"), EXPECTED_MERGED
    )
    assert get_data_file_mtimes(tmp_path / f"trade_date={day(2)}") == mtimes_before


def test_misfiled_days_limits_merge_to_nearby_partitions(spark, history):
    landing.merge_into_history(
        make_tick_files_df(spark, *CORRECTIONS), history.path, misfiled_days=1
    )
    out_of_range_row = (None, 5.0)
    assert_rows_equal(
        history.read().select("trade_date", "close_price"),
        [*(row[:2] for row in EXPECTED_MERGED), out_of_range_row],
    )


def test_failed_merge_can_be_retried(spark, history, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(FolderTable, "_write_day", fail)
        landing.merge_into_history(
            make_tick_files_df(spark, *CORRECTIONS), history.path
        )
    landing.merge_into_history(make_tick_files_df(spark, *CORRECTIONS), history.path)
    assert_rows_equal(
        history.read().select("trade_date", "close_price"),
        [row[:2] for row in EXPECTED_MERGED],
    )


def test_late_arriving_file_does_not_overwrite_newer_data(spark, history):
    for correction in reversed(CORRECTIONS):
        landing.merge_into_history(make_tick_files_df(spark, correction), history.path)
    assert_rows_equal(
        history.read().select("trade_date", "close_price"),
        [row[:2] for row in EXPECTED_MERGED],
    )


def test_incremental_merge_scans_only_affected_partitions(
    spark, tmp_path, history, monkeypatch
):
    first_file = make_landing_file(
        "online/A/0.csv", make_csv_line("2024-01-02 10:00", 7)
    )
    landing.merge_into_history(make_tick_files_df(spark, first_file), history.path)
    # An external writer appends a tick to the wrong partition after the history has been scanned.
    mispartitioned_df = table(
        spark, "tick_history", [tick("10:02", 6.0, trade_date=day(20))]
    )
    mispartitioned_df.write.mode("append").partitionBy("trade_date").parquet(
        history.path
    )
    mtimes_before = get_data_file_mtimes(tmp_path / f"trade_date={day(2)}")
    scanned_paths = set()
    original_scan = FolderTable._scan

    def record_scan(self, description, root, folders=None):
        scanned_paths.update([root] if folders is None else folders)
        return original_scan(self, description, root, folders)

    with monkeypatch.context() as patch:
        patch.setattr(FolderTable, "_scan", record_scan)
        assert (
            landing.merge_into_history(
                make_tick_files_df(spark, first_file, *CORRECTIONS), history.path
            ).count()
            == 3
        )
    assert scanned_paths.isdisjoint(
        [history.path, f"{history.path}/trade_date={day(2)}"]
    )
    assert get_data_file_mtimes(tmp_path / f"trade_date={day(2)}") == mtimes_before
    assert_rows_equal(
        history.read().select("trade_date", "close_price"),
        [*(row[:2] for row in EXPECTED_MERGED[:4]), (day(2), 7.0)],
    )


def test_skips_already_processed_files(spark, tmp_path):
    company_dir = tmp_path / "landing" / "online" / "A"
    history_path = f"{tmp_path}/history"
    company_dir.mkdir(parents=True)

    def write_file_and_find_pending(file_num: int, for_merge: bool):
        (company_dir / f"{file_num}.csv").write_text(
            make_landing_file("", make_csv_line("10:00", file_num))["file_text"]
        )
        os.utime(company_dir / f"{file_num}.csv", (file_num, file_num))
        return landing.find_files_to_load(
            spark, f"{tmp_path}/landing", history_path, for_merge
        )

    landing.merge_into_history(
        write_file_and_find_pending(1, for_merge=True), history_path
    )
    landing.ingest(
        write_file_and_find_pending(2, for_merge=False), history_path, f"{tmp_path}/bad"
    )
    assert write_file_and_find_pending(2, for_merge=False).isEmpty()
    assert_rows_equal(
        write_file_and_find_pending(3, for_merge=True).select("file_path"),
        [("online/A/2.csv",), ("online/A/3.csv",)],
    )


def test_ticks_and_ledger_commit_atomically(spark, tmp_path, monkeypatch):
    history_path = f"{tmp_path}/history"
    original_move = files.move_new
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(files, "move_new", lambda *args: (original_move(*args), fail()))
        landing.ingest(
            make_tick_files_df(spark, *CORRECTIONS), history_path, f"{tmp_path}/bad"
        )
    assert landing.open_history_table(spark, history_path).read().count() == 7
    assert (
        landing.ingest(
            make_tick_files_df(spark, *CORRECTIONS), history_path, f"{tmp_path}/bad"
        )
        .read()
        .count()
        == 7
    )
    assert landing.read_ledger(spark, history_path).count() == 3


def test_compaction_rewrites_only_fragmented_closed_partitions_and_recovers_from_failure(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "ROWS_PER_FILE", 5)
    history = landing.open_history_table(spark, str(tmp_path))
    for price, days in enumerate([(1, 2, 3, 3, 9), (2, 3, 3, 9), (2, 3, 3, 9)]):
        history.append(
            table(
                spark,
                "tick_history",
                [tick(f"{day(n)} 10:00", float(price)) for n in days],
            )
        )
    rows = history.read().collect()
    mtimes_before = get_data_file_mtimes(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(FolderTable, "_record", fail)
        landing.compact(spark, history.path, day(9))
    assert_rows_equal(history.read(), rows)
    landing.compact(spark, history.path, day(9))
    assert_rows_equal(history.read(), rows)
    mtimes_after = get_data_file_mtimes(tmp_path)
    assert {name[11:21] for name in mtimes_before.keys() & mtimes_after.keys()} == {
        str(day(1)),
        str(day(9)),
    }
    assert [
        len(get_data_file_mtimes(tmp_path / f"trade_date={day(n)}")) for n in (2, 3, 9)
    ] in ([1, 1, 3], [1, 2, 3])
    landing.compact(spark, history.path, day(9))
    assert get_data_file_mtimes(tmp_path) == mtimes_after
