"""Migration of historical prices from spreadsheets into the price table."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from headroom.functions.codes import battery_flag
from headroom.functions.numbers import parse_price
from headroom.functions.text import null_if_empty, strip_text
from headroom.functions.times import parse_timestamp
from headroom.layouts import CLEAN_COLUMNS, CLEAN_SCHEMA, PRICE_KEY
from headroom.operators.dedup import first_per_key
from headroom.operators.filters import all_not_null
from headroom.plans.ingest import append_new_keys
from headroom.plans.republish import classify_sheets
from headroom.plans.warehouse import Warehouse
from headroom.runtime import cached
from headroom.sources.sheets import load_stored_table
from headroom.sources.tables import Commit

_SHEET_ROW_KEY = ("sheet_id", "row_no")


@dataclass(frozen=True)
class ImportReport:
    """Metrics for a sheet import: distinct keys, appended keys and rows rejected for an incomplete key."""

    n_keys: int
    n_appended: int
    n_left_out: int
    commit: Commit = field(repr=False)


def parse_sheet_rows(df: DataFrame) -> DataFrame:
    """Parse sheet rows into the clean schema, keeping the sheet ID, row number and raw key (``written``).

    Unparseable values become null. Sheets contain names rather than codes, so no code mapping is
    applied. The battery flag is derived from the resource name alone.
    """
    expressions = {name: null_if_empty(name) for name in CLEAN_COLUMNS} | {
        "time_interval": parse_timestamp("time_interval"),
        "commodity_type": null_if_empty(strip_text("commodity_type")),
        "marginal_price": parse_price("marginal_price"),
        "is_battery": battery_flag("resource_name"),
        "ingested_at_utc": parse_timestamp("ingested_at_utc"),
    }
    columns = [expression.alias(name) for name, expression in expressions.items()]
    return df.select(*_SHEET_ROW_KEY, struct(*PRICE_KEY).alias("written"), *columns)


def import_sheets(sheets: DataFrame, warehouse: Warehouse) -> ImportReport:
    """Append sheet rows with new keys to the price table, so that later loads skip those keys.

    Deduplication keeps the first row per key, ordered by sheet and row number, even if it has no
    price. Sheets with an unknown layout are recorded in ``unknown_sheets``, and rows with an
    incomplete key in ``unimported_rows``.
    """
    prices = warehouse.prices.ensure(CLEAN_SCHEMA)
    has_complete_key = all_not_null(PRICE_KEY)
    with cached(
        parse_sheet_rows(load_stored_table(sheets, classify_sheets(sheets, warehouse)))
    ) as parsed:
        rejected_commit = warehouse.table("unimported_rows").replace(
            parsed.filter(~has_complete_key).select(*_SHEET_ROW_KEY, "written.*")
        )
        append_result = append_new_keys(
            prices,
            first_per_key(
                parsed.filter(has_complete_key), PRICE_KEY, _SHEET_ROW_KEY
            ).select(*CLEAN_COLUMNS),
        )
    return ImportReport(
        append_result.n_offered,
        append_result.commit.n_written,
        rejected_commit.n_written,
        append_result.commit,
    )
