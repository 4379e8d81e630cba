"""Price parsing and validation."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import when

from headroom.functions.reuse import built_once
from headroom.functions.text import ColumnOrName, as_column, matches, strip_text

_NUMBER = r"[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|(?i:infinity|inf))"


@built_once
def parse_price(text: ColumnOrName) -> Column:
    """Parse a decimal number or infinity as a double; return null for anything else.

    A plain cast would also accept ``NaN``, hexadecimal numbers and type suffixes as in ``12d``.
    """
    text = strip_text(text)
    return when(matches(text, _NUMBER), text.try_cast("double"))


@built_once
def is_finite(number: ColumnOrName) -> Column:
    """Check that a number is neither NaN nor infinite. Supports Parquet predicate pushdown."""
    number = as_column(number)
    return (number > -math.inf) & (number < math.inf)


def finite_or_null(number: ColumnOrName) -> Column:
    """Replace NaN and positive or negative infinity with null."""
    return when(is_finite(number), as_column(number))
