"""Jobs that repair and re-enrich price sheets and maintain their metadata tabs."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    get,
    lit,
    transform,
    try_element_at,
    when,
)

from headroom.functions.cells import string_array_literal, make_names_unique
from headroom.functions.text import or_empty
from headroom.layouts import ATTRIBUTES, DISPLAY_NAMES, PUBLISHED_COLUMNS
from headroom.operators.enrichment import enrich_prices, build_label_lookup
from headroom.operators.filters import any_blank
from headroom.operators.metadata import (
    build_load_metadata,
    build_publish_metadata,
    upsert_metadata,
)
from headroom.operators.ordering import add_position, publish_order
from headroom.plans.publish import DEFAULT_LOOKUP_ID
from headroom.plans.warehouse import Warehouse
from headroom.runtime import checkpoint
from headroom.sources.sheets import (
    SHEET_COLUMNS,
    infer_layout,
    extract_sheet_rows,
    unknown_sheets,
)
from headroom.sources.tables import Table


def classify_sheets(sheets: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the inferred layouts of readable sheets, recording the rest in ``unknown_sheets``."""
    layouts = checkpoint(infer_layout(sheets))
    warehouse.table("unknown_sheets").replace(unknown_sheets(layouts))
    return layouts.filter(col("names").isNotNull())


def republish_sheets(
    sheets: DataFrame, dimension: DataFrame, warehouse: Warehouse
) -> Table:
    """Re-enrich, sort and rewrite every readable sheet with the published header.

    The ``republished_sheets`` table uses the input's grid format, with each header in row 0.
    User-added columns follow the published ones. Sheets with an unknown layout are skipped.
    """
    names = col("names")
    layouts = (
        classify_sheets(sheets, warehouse)
        .withColumn("names", make_names_unique(names))
        .withColumn(
            "extra_names",
            array_except(names, string_array_literal([*SHEET_COLUMNS, "resource_key"])),
        )
        .withColumn(
            "extra_places",
            transform("extra_names", lambda name: array_position(names, name)),
        )
    )
    display_names = string_array_literal(
        DISPLAY_NAMES.get(name, name) for name in PUBLISHED_COLUMNS
    )
    header_rows = layouts.select(
        "sheet_id",
        lit(0).cast("long").alias("row_no"),
        concat(display_names, "extra_names").alias("cells"),
    )

    enriched = enrich_prices(
        extract_sheet_rows(sheets, layouts.drop("extra_names")),
        build_label_lookup(dimension),
    )
    extra_cells = transform(
        "extra_places",
        lambda position: or_empty(try_element_at("cells", position.cast("int"))),
    )
    projected = enriched.select(
        "sheet_id", "row_no", *PUBLISHED_COLUMNS, extra_cells.alias("extras")
    )
    data_rows = add_position(
        projected, [*publish_order(projected), "row_no"], ["sheet_id"]
    ).select(
        "sheet_id",
        col("position").alias("row_no"),
        concat(array(*PUBLISHED_COLUMNS), "extras").alias("cells"),
    )
    republished = warehouse.table("republished_sheets")
    republished.replace(header_rows.unionByName(data_rows))
    return republished


def read_republished(republished: Table) -> DataFrame:
    """Read the data rows of republished sheets as named columns, with each row's ``position``."""
    return _read_cells_as_columns(republished).filter(col("position") > 0)


def count_republished_rows(republished: Table) -> DataFrame:
    """Compute the same counts as ``sheet_counts`` from sheets that are already republished."""
    is_data_row = col("position") > 0
    unmatched_name = when(is_data_row & any_blank(ATTRIBUTES), col("resource_name"))
    return (
        _read_cells_as_columns(republished)
        .groupBy("sheet_id")
        .agg(
            count_if(is_data_row).alias("n_rows"),
            count_distinct(unmatched_name).alias("n_unmatched"),
        )
    )


def _read_cells_as_columns(republished: Table) -> DataFrame:
    columns = [
        get("cells", index).alias(name) for index, name in enumerate(PUBLISHED_COLUMNS)
    ]
    return republished.read().select(
        "sheet_id", col("row_no").alias("position"), *columns
    )


def sheet_counts(sheets: DataFrame, dimension: DataFrame) -> DataFrame:
    """Count the rows and distinct unmatched names that each readable sheet will have after republishing."""
    layouts = checkpoint(infer_layout(sheets)).filter(col("names").isNotNull())
    enriched = enrich_prices(
        extract_sheet_rows(sheets, layouts), build_label_lookup(dimension)
    )
    unmatched_name = when(any_blank(ATTRIBUTES), col("resource_name"))
    counts = enriched.groupBy("sheet_id").agg(
        count("*").alias("n_rows"), count_distinct(unmatched_name).alias("n_unmatched")
    )
    return layouts.select("sheet_id").join(counts, "sheet_id", "left").fillna(0)


def record_sheet_load(metadata: Table, sheets: DataFrame, run_time: datetime) -> None:
    """Upsert load metadata into every metadata tab, creating a tab for each sheet that has none."""
    existing = metadata.read()
    sheet_ids = existing.select("sheet_id").union(sheets.select("sheet_id")).distinct()
    metadata.replace(
        upsert_metadata(
            existing, build_load_metadata(run_time), sheet_ids, ["sheet_id"]
        )
    )


def record_sheet_publish(
    metadata: Table,
    counts: DataFrame,
    run_time: datetime,
    lookup_id: str = DEFAULT_LOOKUP_ID,
) -> None:
    """Upsert publish metadata for each sheet in ``counts``, the output of ``sheet_counts``."""
    publish_metadata = build_publish_metadata(
        run_time, col("n_rows"), col("n_unmatched"), lookup_id
    )
    metadata.replace(
        upsert_metadata(metadata.read(), publish_metadata, counts, ["sheet_id"])
    )
