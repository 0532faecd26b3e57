"""Expression helpers for arrays, literals and keys."""

import json
from collections.abc import Callable, Collection

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row even if `body` references it inside a lambda."""
    return F.transform(F.array(value), body)[0]


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Convert a nested Python value to a single literal, regardless of its number of elements."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def isin_null_safe(column: Column, values: Collection) -> Column:
    """Like `isin`, but also match nulls when `values` contains None."""
    matches_non_null = column.isin([value for value in values if value is not None])
    return matches_non_null | column.isNull() if None in values else matches_non_null


def digest(*columns: Column) -> Column:
    """Return a 32-byte SHA-256 hash of the columns, for use as a shuffle key in place of long strings.

    Each value is length-prefixed, so nulls, empty strings and shifted column boundaries hash differently.
    """
    string_cols = [column.cast("string") for column in columns]
    parts = [
        part
        for string_col in string_cols
        for part in (F.coalesce(F.octet_length(string_col), F.lit(-1)), string_col)
    ]
    return F.unhex(F.sha2(F.concat_ws(":", *parts), 256))


def array_sum(numbers: Column) -> Column:
    """Sum an array of doubles, returning 0 for an empty array."""
    return F.aggregate(numbers, F.lit(0.0), lambda acc, x: acc + x)


def quoted(name: str) -> str:
    """Quote a column name with backticks so that Spark does not parse dots as nested field access."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
