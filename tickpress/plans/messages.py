"""Batch job that decodes an archived tick topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickpress.operators.messages import decode_messages
from tickpress.sinks.tables import open_table


def write_decoded(messages: DataFrame, output: str, errors_location: str) -> DataFrame:
    """Decode and store all messages, copy invalid ones to `errors_location`, and return the decoded rows.

    The stored table keeps the raw payload of invalid messages only, so the JSON is parsed just once.
    """
    spark = messages.sparkSession
    is_invalid = F.col("status") != "ok"
    decoded = decode_messages(messages.select("msg_offset", "payload"))
    table = open_table(spark, output)
    table.overwrite(decoded.withColumn("payload", F.when(is_invalid, F.col("payload"))))
    stored = table.read()
    open_table(spark, errors_location).overwrite(
        stored.filter(is_invalid).select("msg_offset", "payload", "status")
    )
    return stored.drop("payload")
