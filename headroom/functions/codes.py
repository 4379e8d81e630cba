"""Column expressions that map the publisher's codes to readable names."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, lit, upper, when

from headroom.functions.reuse import built_once
from headroom.functions.text import WHITESPACE, ColumnOrName, as_column, title_case
from headroom.market import BATTERY_NAME_MARKER, COMMODITY_NAMES, REGION_NAMES


def map_codes(
    code: ColumnOrName, mapping: Mapping[str, str], default: Column | None = None
) -> Column:
    """Map a code by exact match. Unknown codes return ``default`` if given, and otherwise pass through."""
    code = as_column(code)
    mapped = code if default is None else default
    for key, name in mapping.items():
        mapped = when(code == key, name).otherwise(mapped)
    return mapped


@built_once
def map_region(code: ColumnOrName) -> Column:
    """Map a grid region code to its name; unknown codes pass through."""
    return map_codes(code, REGION_NAMES)


def map_commodity(code: ColumnOrName) -> Column:
    """Map a reserve commodity code to its name; unknown codes pass through."""
    return map_codes(code, COMMODITY_NAMES)


@built_once
def commodity_name(code: ColumnOrName) -> Column:
    """Map a commodity code to its stored name. Unknown codes are trimmed and title-cased; blanks become null."""
    trimmed_code = btrim(code, lit(WHITESPACE))
    return map_codes(
        code, COMMODITY_NAMES, when(trimmed_code != "", title_case(trimmed_code))
    )


@built_once
def battery_flag(resource_name: ColumnOrName) -> Column:
    """Check whether a resource name contains the battery marker, ignoring case. Null names return false."""
    return coalesce(upper(resource_name).contains(BATTERY_NAME_MARKER), lit(False))
