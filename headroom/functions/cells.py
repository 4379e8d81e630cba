"""Column expressions for spreadsheet rows stored as arrays of string cells."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_except,
    array_max,
    array_position,
    array_repeat,
    btrim,
    coalesce,
    concat,
    concat_ws,
    forall,
    get,
    lit,
    lower,
    regexp_replace,
    sequence,
    size,
    struct,
    transform,
    when,
)

from headroom.functions.codes import map_codes
from headroom.functions.reuse import built_once
from headroom.functions.text import ColumnOrName, as_column, is_blank, or_empty


def string_array_literal(values: Iterable[str]) -> Column:
    """Build an ``array<string>`` literal."""
    return array(*map(lit, values)).cast("array<string>")


def normalize_heading(heading: Column) -> Column:
    """Lowercase a header and join its alphanumeric runs with single underscores."""
    return btrim(regexp_replace(lower(or_empty(heading)), "[^a-z0-9]+", "_"), lit("_"))


def normalize_headers(cells: ColumnOrName) -> Column:
    """Normalize every cell in a header row."""
    return transform(cells, normalize_heading)


def canonicalize_headers(cells: ColumnOrName, aliases: Mapping[str, str]) -> Column:
    """Normalize every cell in a header row and map aliases to their canonical names."""
    return transform(normalize_headers(cells), lambda name: map_codes(name, aliases))


def make_names_unique(names: ColumnOrName) -> Column:
    """Add the lowest unused suffix to case-insensitive duplicates: ``a, A, a_1`` becomes ``a, A_1, a_1_1``."""

    def append_unique(acc: Column, name: Column) -> Column:
        def is_unused(candidate: Column) -> Column:
            return ~array_contains(acc["lowered"], lower(candidate))

        suffixes = sequence(lit(1), size(acc))
        suffixed = get(
            F.filter(
                transform(suffixes, lambda suffix: concat_ws("_", name, suffix)),
                is_unused,
            ),
            0,
        )
        unique_name = when(is_unused(name), name).otherwise(suffixed)
        return array_append(
            acc, struct(unique_name.alias("name"), lower(unique_name).alias("lowered"))
        )

    return aggregate(
        names,
        array().cast("array<struct<name: string, lowered: string>>"),
        append_unique,
    )["name"]


def find_missing_names(names: ColumnOrName, required: Iterable[str]) -> Column:
    """Return the required names missing from ``names``, preserving the order of ``required``."""
    return array_except(string_array_literal(required), names)


@built_once
def leftmost_indexes(names: ColumnOrName, target_names: Iterable[str]) -> Column:
    """Return the zero-based index of each target name's first occurrence in ``names``, or -1 if absent."""
    return array(
        *[(array_position(names, name) - 1).cast("int") for name in target_names]
    )


@built_once
def cells_at(
    cells: ColumnOrName, indexes: ColumnOrName, names: Iterable[str]
) -> Mapping[str, Column]:
    """Map each name to its cell, using indexes from ``leftmost_indexes``. Missing cells are null."""
    return {
        name: get(cells, get(indexes, position)) for position, name in enumerate(names)
    }


@built_once
def is_blank_row(cells: ColumnOrName) -> Column:
    """Check whether every cell is null, empty or whitespace."""
    return forall(cells, is_blank)


def pad_or_truncate(cells: ColumnOrName, width: Column | int) -> Column:
    """Truncate a row to ``width`` cells, or pad it with empty strings."""
    return F.slice(concat(cells, array_repeat(lit(""), width)), 1, width)


def without_trailing_empties(cells: ColumnOrName) -> Column:
    """Drop trailing null or empty cells from a row."""
    non_empty_positions = transform(
        cells, lambda cell, index: when(cell != "", index + 1)
    )
    return F.slice(
        as_column(cells), 1, coalesce(array_max(non_empty_positions), lit(0))
    )
