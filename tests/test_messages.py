"""Tests for tick message decoding and message sources and sinks. The corrupt payloads are synthetic."""

import datetime as dt

import pytest

from tests.support import assert_rows_equal, at, make_df, payload, table
from tickpress.operators.messages import decode_messages
from tickpress.plans.messages import write_decoded
from tickpress.sinks.tables import FolderTable
from tickpress.sources.messages import (
    JsonLinesFolder,
    KafkaTopic,
    TopicArchive,
    message_sink,
    message_source,
)


def messages(spark, payloads):
    return table(
        spark,
        "tick_messages",
        [(offset, at("12:00"), body) for offset, body in enumerate(payloads)],
    )


def test_invalid_field_does_not_affect_other_fields(spark):
    tick_time = at("10:00")
    malformed = (None, None, None, None, "malformed")
    expected = {
        payload("10:00", high="2.5", low=1): ("A", tick_time, 2.5, 1.0, "ok"),
        payload("10:00", " a ", high=" 1e2 ", low="x", extra=[1]): (
            " a ",
            tick_time,
            100.0,
            None,
            "ok",
        ),
        payload("10:00", None, high={"value": 1}, low="1", open=True): (
            None,
            tick_time,
            None,
            1.0,
            "ok",
        ),
        payload("10:00", HIGH="2", low="NaN"): ("A", tick_time, None, None, "ok"),
        b" \n" + payload("10:00") + b"\n": ("A", tick_time, None, None, "ok"),
        b'{"company_name": "A", "time": "soon", "high": "2"}': (
            "A",
            None,
            2.0,
            None,
            "no_time",
        ),
        b"{}": (None, None, None, None, "no_time"),
        payload("10:00")[:-1]: malformed,
        payload("10:00") + b" and more": malformed,
        payload("10:00") + b"]": malformed,
        payload("10:00") + b',{"time":"end of payload"}] junk': malformed,
        payload("10:00") + b"," + payload("10:01"): malformed,
        b"[" + payload("10:00") + b"]": malformed,
        payload("10:00").replace(b"A", b"\xff"): malformed,
        payload("10:00").replace(b'"', b"'"): malformed,
        **dict.fromkeys([b"null", b"7", b'"text"', b'""', b"", None], malformed),
    }
    decoded_df = decode_messages(messages(spark, expected).repartition(2)).orderBy(
        "msg_offset"
    )
    actual = decoded_df.select(
        "company_name", "tick_time", "high_price", "low_price", "status"
    ).collect()
    assert dict(zip(expected, map(tuple, actual))) == expected


def test_invalid_messages_are_written_to_error_table_with_raw_payload(spark, tmp_path):
    decoded_df = write_decoded(
        messages(spark, [payload("10:00"), b"\xff", b"{}"]),
        f"{tmp_path}/all",
        f"{tmp_path}/bad",
    )
    assert decoded_df.count() == 3
    assert_rows_equal(
        FolderTable(spark, f"{tmp_path}/bad").read(),
        [(1, b"\xff", "malformed"), (2, b"{}", "no_time")],
    )


def test_parses_source_and_sink_uris():
    assert message_source("kafka://one:9092,two:9092/ticks") == KafkaTopic(
        "one:9092,two:9092", "ticks", "latest"
    )
    assert (
        message_source("kafka://one:9092/ticks?from=earliest").starting_offsets
        == "earliest"
    )
    assert message_source("parquet:/archive") == TopicArchive("/archive")
    assert message_sink("/windows") == JsonLinesFolder("/windows")
    with pytest.raises(ValueError):
        message_sink("kafka://one:9092")


def test_converts_kafka_records_to_messages_with_utc_timestamps(spark):
    record = (7, at("10:00").replace(tzinfo=dt.UTC), b"{}")
    records_df = make_df(
        spark, "offset bigint, timestamp timestamp, value binary", [record]
    )
    assert_rows_equal(KafkaTopic.from_records(records_df), [(7, at("10:00"), b"{}")])
