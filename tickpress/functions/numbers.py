"""Strict number parsing. Spark's built-in casts also accept `NaN`, `1d` and hexadecimal floats."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"^ *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"
_INTEGER_PATTERN = r"^ *+[+-]?\d++ *\z"


def decimal_number(text: Column) -> Column:
    """Parse a finite decimal number with optional sign, exponent and surrounding spaces; null if invalid."""
    number = text.try_cast("double")
    return F.when((F.abs(number) < math.inf) & text.rlike(_DECIMAL_PATTERN), number)


def whole_number(text: Column) -> Column:
    """Parse an integer with optional sign and surrounding spaces; null if invalid."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))
