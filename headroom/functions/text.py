"""Unicode-aware text cleaning."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    initcap,
    lit,
    nullif,
    regexp_replace,
    substring,
    translate,
    upper,
    when,
)

from headroom.functions.reuse import built_once

ColumnOrName = Column | str

# All characters that ``str.strip`` removes; U+3000 is the highest such code point.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches a regular expression."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


@built_once
def strip_text(text: ColumnOrName) -> Column:
    """Strip leading and trailing whitespace, including the tabs and no-break spaces that ``trim`` leaves."""
    text = as_column(text).cast("string")
    # Fast path: nearly all values start and end with visible ASCII, and checking is 10x cheaper than trimming.
    is_trimmed = text.between("!", "~") & substring(text.cast("binary"), -1, 1).between(
        b"!", b"~"
    )
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITESPACE)))


def or_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


@built_once
def tidy_text(text: ColumnOrName) -> Column:
    """Strip leading and trailing whitespace and replace null with an empty string."""
    return or_empty(strip_text(text))


@built_once
def is_blank(text: ColumnOrName) -> Column:
    """Check whether a string is null, empty or only whitespace."""
    return tidy_text(text) == ""


@built_once
def resource_key(name: ColumnOrName) -> Column:
    """Normalize a name into a non-null join key by removing all whitespace and uppercasing it."""
    name = or_empty(name)
    return upper(
        when(matches(name, "[!-~]*+"), name).otherwise(translate(name, WHITESPACE, ""))
    )


@built_once
def title_case(text: ColumnOrName) -> Column:
    """Capitalize every run of letters, so that ``pump_load`` becomes ``Pump_Load``.

    ``initcap`` only treats spaces as word boundaries, so a temporary space is inserted before each run.
    """
    spaced = regexp_replace(text, r"\p{L}+", " $0")
    title_cased = regexp_replace(initcap(spaced), r" (?=\p{L})", "")
    return when(matches(text, "[A-Za-z]*+"), initcap(text)).otherwise(title_cased)
