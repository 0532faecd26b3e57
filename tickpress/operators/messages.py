"""Decode JSON tick messages."""

import secrets

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickpress import schemas
from tickpress.functions.numbers import decimal_number
from tickpress.functions.times import message_time
from tickpress.operators.shaping import with_pushdown_barrier

_MESSAGE_ARRAY_SCHEMA = (
    f"array<struct<{schemas.to_ddl(dict.fromkeys(schemas.MESSAGE_FIELDS, 'string'))}>>"
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Randomly generated per process and never exposed, so a payload cannot spoof it.
_END_SENTINEL = secrets.token_hex(8)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Parse each payload and add `company_name`, `tick_time`, the measures and a `status`.

    The status is `malformed` if the payload is not exactly one complete UTF-8 JSON object, `no_time` if its
    time is missing or unparseable, and `ok` otherwise. An invalid field becomes null without affecting the others.
    """
    # Spark stops parsing after the first JSON value. Wrapping the payload in an array that ends with a
    # sentinel detects trailing content, which either invalidates the array or displaces the sentinel.
    payload_text = F.try_validate_utf8(F.col("payload").cast("string"))
    values = F.from_json(
        F.concat(F.lit("["), payload_text, F.lit(f',{{"time":"{_END_SENTINEL}"}}]')),
        _MESSAGE_ARRAY_SCHEMA,
        _STRICT_JSON_OPTIONS,
    )
    is_well_formed = (F.array_size("values") == 2) & (
        F.get("values", 1)["time"] == _END_SENTINEL
    )
    message = F.col("message")
    parsed = with_pushdown_barrier(messages, "values", values).withColumn(
        "message", F.when(is_well_formed, F.get("values", 0))
    )
    field_by_column = {
        column: field for field, column in schemas.MESSAGE_FIELDS.items()
    }
    status = (
        F.when(message.isNull(), "malformed")
        .when(F.isnull("tick_time"), "no_time")
        .otherwise("ok")
    )
    return with_pushdown_barrier(
        parsed, "tick_time", message_time(message["time"])
    ).select(
        *messages.columns,
        "message.company_name",
        "tick_time",
        *(
            decimal_number(message[field_by_column[column]]).alias(column)
            for column in schemas.MEASURES
        ),
        status.alias("status"),
    )


def filter_timestamped_ticks(messages: DataFrame) -> DataFrame:
    """Decode the messages and keep those with a non-null `tick_time`."""
    return decode_messages(messages).filter(F.isnotnull("tick_time"))
