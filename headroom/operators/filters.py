"""Row filters and fills for missing and blank values."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, concat_ws, inline, struct, when

from headroom.functions.text import is_blank
from headroom.operators.columns import named


def filter_without_pushdown(
    df: DataFrame, computed_cols: Sequence[str], condition: Column
) -> DataFrame:
    """Filter like ``df.where(condition)``, but block predicate pushdown on expensive ``computed_cols``.

    Catalyst pushes filters, including inferred null checks, below a projection by inlining its
    expressions, so every parse would run twice. Passing the columns through a generator that
    emits zero or one row gives the same result and acts as a pushdown barrier.
    """
    filter_generator = inline(when(condition, array(struct(*computed_cols))))
    passthrough_cols = [named(name) for name in df.columns if name not in computed_cols]
    return df.select(*passthrough_cols, filter_generator).select(
        *map(named, df.columns)
    )


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when all of the columns are non-null."""
    return reduce(operator.and_, (named(name).isNotNull() for name in columns))


def any_blank(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when any of the columns is null, empty or only whitespace."""
    return reduce(operator.or_, (is_blank(named(name)) for name in columns))


def filter_any_blank(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the rows in which at least one of the columns is blank."""
    return df.filter(any_blank(columns))


def drop_blank_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop the rows in which all of the columns are blank."""
    return df.filter(~is_blank(concat_ws("", *map(named, columns))))


def drop_blank_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop the rows in which any key column is null or an empty string."""
    dtypes = dict(df.dtypes)
    non_empty_checks = [named(key) != "" for key in keys if dtypes[key] == "string"]
    return filter_without_pushdown(
        df, keys, reduce(operator.and_, non_empty_checks, all_not_null(keys))
    )


def fill_blank(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace nulls in these string columns with empty strings."""
    return df.fillna("", subset=list(columns))
