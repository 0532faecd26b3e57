"""Tests for the Kafka-to-Kafka streaming job. A Python data source stubs the connector, so no broker is needed."""

import datetime as dt
import json

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceStreamWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from tests.support import payload
from tickpress.sources.messages import KafkaTopic, message_sink, message_source
from tickpress.streaming.running import Run
from tickpress.streaming.windows import start_window_stats


@pytest.fixture
def session(spark, tmp_path, monkeypatch):
    """Return a session whose stub Kafka connector emits three ticks and records its options and output in `tmp_path`."""
    payloads = [payload(time) for time in ("10:01", "10:02", "10:10")]

    class Reader(SimpleDataSourceStreamReader):
        def initialOffset(self):
            return {"next": 0}

        def read(self, start):
            records = [
                (offset, dt.datetime.now(dt.UTC), value)
                for offset, value in enumerate(payloads)
            ]
            return iter(records[start["next"] :]), {"next": len(records)}

    class Writer(DataSourceStreamWriter):
        def write(self, rows):
            for row in rows:
                (tmp_path / "sent.json").write_text(row.value)
            return WriterCommitMessage()

    class Connector(DataSource):
        def schema(self):
            return "offset bigint, timestamp timestamp, value binary"

        def simpleStreamReader(self, schema):
            (tmp_path / "reader.json").write_text(json.dumps(dict(self.options)))
            return Reader()

        def streamWriter(self, schema, overwrite):
            (tmp_path / "writer.json").write_text(json.dumps(dict(self.options)))
            return Writer()

    spark.dataSource.register(Connector)
    monkeypatch.setattr(KafkaTopic, "FORMAT", Connector.name())
    return spark


def test_window_stats_stream_from_source_topic_to_sink_topic(session, tmp_path):
    source = message_source("kafka://one:1,two:2/ticks?from=earliest")
    sink = message_sink("kafka://three:3/windows")
    query = start_window_stats(
        source.read_stream(session), sink, Run(f"{tmp_path}/checkpoint", "0 seconds", 1)
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    reader_options, sent_message, writer_options = (
        json.loads(path.read_text()) for path in sorted(tmp_path.glob("*.json"))
    )
    assert (reader_options["kafka.bootstrap.servers"], reader_options["subscribe"]) == (
        "one:1,two:2",
        "ticks",
    )
    assert reader_options["startingoffsets"] == "earliest"
    assert (writer_options["kafka.bootstrap.servers"], writer_options["topic"]) == (
        "three:3",
        "windows",
    )
    assert (sent_message["company_name"], sent_message["count"]) == ("A", 2)
