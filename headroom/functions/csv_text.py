"""Column expressions for parsing and writing CSV documents stored in a string column.

Spark's CSV reader maps all files to one header by position and needs the column count in advance.
These expressions allow a different header and column count per document. A field that starts with
a double quote may contain commas, line breaks and doubled quotes; any other quote is literal.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substr,
    transform,
    when,
)

from headroom.functions.reuse import built_once
from headroom.functions.text import ColumnOrName, as_column, or_empty

_BYTE_ORDER_MARK = "\ufeff"
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_QUOTED_FIELD = rf'(?<![^,\n])"{_QUOTED_TEXT}"'
_START_OF_LINE = r"(?<![^\n])(?!\z)"
_NOT_BLANK = r"(?![ \t]*+(?:\r?\n|\z))"
_RECORD = rf'(?:[^"\r\n]++|{_QUOTED_FIELD}|"|\r(?!\n))*+'
_FIELD = rf'(?:{_QUOTED_FIELD}|(?!"))[^,]*+'


@built_once
def csv_records(document: ColumnOrName, keep_blank: bool = False) -> Column:
    """Split a document into raw records, removing the byte order mark and line terminators."""
    document = as_column(document)
    without_bom = substr(document, lit(2))
    text = when(document.startswith(_BYTE_ORDER_MARK), without_bom).otherwise(document)
    pattern = _START_OF_LINE + ("" if keep_blank else _NOT_BLANK) + _RECORD
    return regexp_extract_all(text, lit(pattern), 0)


def _split_raw_fields(record: Column) -> Column:
    return regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"), 1)


def _unquote(field: Column) -> Column:
    """Unquote and unescape a field. Text after the closing quote is preserved as is."""
    pattern = rf'(?s)\A"({_QUOTED_TEXT})"(.*)'
    unescaped = replace(regexp_extract(field, pattern, 1), lit('""'), lit('"'))
    value = concat(unescaped, regexp_extract(field, pattern, 2))
    return when(field.startswith('"'), value).otherwise(field)


@built_once
def csv_values(record: ColumnOrName) -> Column:
    """Parse a record into an array of field values."""
    record = as_column(record)
    return when(
        record.contains('"'), transform(_split_raw_fields(record), _unquote)
    ).otherwise(split(record, ","))


def count_fields(record: Column) -> Column:
    """Count the fields in a record."""
    n_commas = octet_length(record) - octet_length(replace(record, lit(",")))
    return when(record.contains('"'), size(_split_raw_fields(record))).otherwise(
        n_commas + 1
    )


def has_unclosed_quote(record: Column) -> Column:
    """Check whether a record contains a quoted field with no closing quote."""
    return record.contains('"') & ~record.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")


def to_csv_record(values: ColumnOrName) -> Column:
    """Serialize values as a CSV record that round-trips exactly. Nulls are written as empty fields."""

    def format_field(value: Column) -> Column:
        quoted = concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
        needs_quotes = value.rlike(rf'[",\r\n]|\A[ \t{_BYTE_ORDER_MARK}]')
        return when(needs_quotes, quoted).otherwise(or_empty(value))

    # Write an empty record as one quoted empty field, since readers skip blank lines.
    return regexp_replace(
        array_join(transform(values, format_field), ","), r"\A\z", '""'
    )
