"""Message endpoints: a Kafka topic, a JSON Lines folder, or a topic archived as Parquet.

Sources return `msg_offset`, `broker_time` and `payload`. Sinks expect a `payload` column.
"""

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tickpress import schemas
from tickpress.functions.times import from_instant
from tickpress.sources.tables import stream_table


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka source and at-least-once sink. Requires Spark's Kafka connector on the classpath."""

    FORMAT: ClassVar[str] = "kafka"

    servers: str
    topic: str
    starting_offsets: str = "latest"

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Stream the topic's messages, parallelized across all cores even if it has a single partition."""
        records_df = (
            spark.readStream.format(self.FORMAT)
            .option("kafka.bootstrap.servers", self.servers)
            .option("subscribe", self.topic)
            .option("startingOffsets", self.starting_offsets)
            .option("minPartitions", spark.sparkContext.defaultParallelism)
            .load()
        )
        return self.from_records(records_df)

    def write_stream(self, messages_df: DataFrame) -> DataStreamWriter:
        """Return a streaming writer that publishes messages to the topic."""
        return self._address(_to_value_column(messages_df).writeStream)

    def write(self, messages_df: DataFrame) -> None:
        """Publish a batch of messages to the topic."""
        self._address(_to_value_column(messages_df).write).save()

    @staticmethod
    def from_records(records_df: DataFrame) -> DataFrame:
        """Convert Kafka records to the message schema."""
        return records_df.select(
            F.col("offset").alias("msg_offset"),
            from_instant(F.col("timestamp")).alias("broker_time"),
            F.col("value").alias("payload"),
        )

    def _address(self, writer):
        return (
            writer.format(self.FORMAT)
            .option("kafka.bootstrap.servers", self.servers)
            .option("topic", self.topic)
        )


@dataclass(frozen=True)
class JsonLinesFolder:
    """A folder of files with one message per line and no offsets. Streaming writes are exactly-once."""

    path: str

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages from files as they arrive in the folder."""
        return self._from_lines(spark.readStream.text(self.path))

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the messages committed so far, each with its source `file_name`."""
        return self._from_lines(spark.read.text(self.path))

    def write_stream(self, messages_df: DataFrame) -> DataStreamWriter:
        """Return a streaming writer that appends messages to the folder."""
        return (
            _to_value_column(messages_df)
            .writeStream.format("text")
            .option("path", self.path)
        )

    def write(self, messages_df: DataFrame) -> None:
        """Append a batch of messages to the folder."""
        _to_value_column(messages_df).write.mode("append").text(self.path)

    @staticmethod
    def _from_lines(lines_df: DataFrame) -> DataFrame:
        return lines_df.select(
            F.lit(None).cast("bigint").alias("msg_offset"),
            from_instant(F.col("_metadata.file_modification_time")).alias(
                "broker_time"
            ),
            F.col("value").cast("binary").alias("payload"),
            "_metadata.file_name",
        )


@dataclass(frozen=True)
class TopicArchive:
    """A read-only Parquet archive of a topic's records, used for replays."""

    path: str

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Stream the archived messages, including those in files added later."""
        return stream_table(spark, self.path, schemas.TABLES["tick_messages"])


MessageSink = KafkaTopic | JsonLinesFolder
MessageSource = MessageSink | TopicArchive


def message_sink(address: str) -> MessageSink:
    """Create a sink from a `kafka://host:port[,host:port]/topic` URI or a folder path."""
    if not address.startswith("kafka://"):
        return JsonLinesFolder(address)
    servers, _, topic = address.removeprefix("kafka://").partition("/")
    topic, _, starting_offsets = topic.partition("?from=")
    if not servers or not topic:
        raise ValueError(f"Expected kafka://servers/topic, got {address}")
    return KafkaTopic(servers, topic, starting_offsets or "latest")


def message_source(address: str) -> MessageSource:
    """Create a source from a `message_sink` address or `parquet:<path>`. Topics accept a `?from=earliest` suffix."""
    if address.startswith("parquet:"):
        return TopicArchive(address.removeprefix("parquet:"))
    return message_sink(address)


def _to_value_column(messages_df: DataFrame) -> DataFrame:
    return messages_df.select(F.col("payload").alias("value"))
