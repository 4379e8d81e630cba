"""Operators on a table's column names and order. None of them triggers a Spark job."""

import itertools
import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StringType, StructField, StructType

from headroom.functions.reuse import built_once
from headroom.layouts import DISPLAY_NAMES, LOOKUP_ALIASES


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""

    def __init__(self, input_name: str, missing: Sequence[str]):
        super().__init__(f"Missing from {input_name}: {', '.join(missing)}")
        self.missing = list(missing)


@built_once
def named(name: str) -> Column:
    """Return a quoted column reference, so that dots and backticks in the name are treated literally."""
    return col("`" + name.replace("`", "``") + "`")


def require_columns(
    df: DataFrame, columns: Iterable[str], input_name: str = "the table"
) -> DataFrame:
    """Return ``df`` unchanged, or raise ``MissingColumnsError`` listing every missing column."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise MissingColumnsError(input_name, missing)
    return df


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case all column names."""
    return df.toDF(*map(str.lower, df.columns))


def normalize_columns(df: DataFrame) -> DataFrame:
    """Normalize names to lower-case words joined by underscores: ``Unit/Gen.`` becomes ``unit_gen``."""
    return df.toDF(
        *["_".join(re.findall("[a-z0-9]+", name.lower())) for name in df.columns]
    )


def make_column_names_unique(df: DataFrame) -> DataFrame:
    """Append the lowest unused suffix (``_1``, ``_2``, ...) to each duplicate column name.

    Names that differ only in case count as duplicates, since Spark resolves them case-insensitively.
    """
    used_names: dict[str, str] = {}
    for name in df.columns:
        candidates = itertools.chain(
            [name], (f"{name}_{n}" for n in itertools.count(1))
        )
        unique_name = next(
            candidate for candidate in candidates if candidate.lower() not in used_names
        )
        used_names[unique_name.lower()] = unique_name
    return df.toDF(*used_names.values())


def canonicalize_columns(
    df: DataFrame, aliases: Mapping[str, str] = LOOKUP_ALIASES
) -> DataFrame:
    """Normalize names and resolve aliases. If names collide, the leftmost column gets the unsuffixed name."""
    names = normalize_columns(df).columns
    return make_column_names_unique(
        df.toDF(*[aliases.get(name, name) for name in names])
    )


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select exactly these columns, in this order."""
    return require_columns(df, columns).select(*map(named, columns))


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop these columns if present, under either their internal or display names."""
    return df.drop(
        *columns, *[DISPLAY_NAMES[name] for name in columns if name in DISPLAY_NAMES]
    )


def rename_columns(
    df: DataFrame, display_names: Mapping[str, str] = DISPLAY_NAMES
) -> DataFrame:
    """Rename columns to their display names."""
    return df.withColumnsRenamed(dict(display_names))


def restore_column_names(
    df: DataFrame, display_names: Mapping[str, str] = DISPLAY_NAMES
) -> DataFrame:
    """Undo ``rename_columns``."""
    return df.withColumnsRenamed(
        {display_name: name for name, display_name in display_names.items()}
    )


def reorder_columns(df: DataFrame, leading_columns: Sequence[str]) -> DataFrame:
    """Move any ``leading_columns`` that exist to the front, preserving the order of the rest."""
    positions = {name: index for index, name in enumerate(leading_columns)}
    ordered_columns = sorted(
        df.columns, key=lambda name: positions.get(name, len(positions))
    )
    return df.select(*map(named, ordered_columns))


def align_to_schema(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Align columns to a schema by name. Missing string columns are filled with empty strings, others with null."""
    source_types = {field.name: field.dataType for field in df.schema}

    def align_field(field: StructField) -> Column:
        if source_types.get(field.name) == field.dataType:
            return named(field.name)
        fill_value = "" if isinstance(field.dataType, StringType) else None
        value = named(field.name) if field.name in source_types else lit(fill_value)
        return value.cast(field.dataType).alias(field.name)

    return df.select(*map(align_field, target_schema.fields))
