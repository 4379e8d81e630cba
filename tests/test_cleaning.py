"""Tests for cleaning, new-key detection and enrichment."""

import math

import pytest

from headroom.layouts import (
    ATTRIBUTES,
    CLEAN_COLUMNS,
    LOOKUP_COLUMNS,
    PUBLISHED_COLUMNS,
    RAW_COLUMNS,
)
from headroom.operators import cleaning, enrichment
from headroom.operators.columns import MissingColumnsError, rename_columns
from tests.support import at, create_df, collect_sorted_rows, create_prices_df

RUN_TIME = at("2024-04-30 23:00:00.5")


def lines(spark, *overrides):
    defaults = dict(
        zip(RAW_COLUMNS, ["2024-04-01 00:05:00", "CLUZ", "Dr", "GEN", "A", "1"])
    )
    schema = "line_id bigint, " + ", ".join(f"{name} string" for name in RAW_COLUMNS)
    return create_df(
        spark,
        schema,
        [{"line_id": n, **defaults, **row} for n, row in enumerate(overrides)],
    )


def labels(spark, *entries):
    schema = "entry_id bigint, " + ", ".join(
        f"{name} string" for name in LOOKUP_COLUMNS
    )
    resources_df = create_df(
        spark, schema, [(n, *entry) for n, entry in enumerate(entries)]
    )
    return enrichment.build_label_lookup(enrichment.dedup_dimension(resources_df))


def test_accepts_raw_columns_in_any_case_and_order(spark):
    raw_df = lines(spark, {})
    clean_df = cleaning.clean_prices(
        raw_df.select(
            [raw_df[name].alias(name.upper()) for name in reversed(raw_df.columns)]
        ),
        RUN_TIME,
    )
    assert clean_df.columns == list(CLEAN_COLUMNS)
    lineage = ("RSVMKT", "https://market.example/reserve/", at("2024-04-30 23:00"))
    assert collect_sorted_rows(clean_df) == [
        (
            at("2024-04-01 00:05"),
            "Luzon",
            "Dispatchable",
            "Gen",
            "A",
            1.0,
            False,
            *lineage,
        )
    ]


def test_error_lists_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match="region_name, marginal_price"):
        cleaning.clean_prices(
            lines(spark).drop("marginal_price", "region_name"), RUN_TIME
        )
    with pytest.raises(MissingColumnsError, match="commodity_type"):
        cleaning.get_existing_keys(create_prices_df(spark, []).drop("commodity_type"))


def test_drops_only_rows_missing_key_or_price(spark):
    invalid = [
        {"time_interval": "EOF"},
        {"marginal_price": "NaN"},
        {"commodity_type": None},
        {"resource_name": " "},
    ]
    valid = [
        {"resource_name": "B", "region_name": None, "marginal_price": "-5"},
        {"resource_name": "C", "marginal_price": "inf"},
    ]
    clean_df = cleaning.clean_prices(lines(spark, *invalid, *valid), RUN_TIME)
    assert collect_sorted_rows(clean_df, "resource_name", "marginal_price") == [
        ("B", -5.0),
        ("C", math.inf),
    ]


def test_dedup_keeps_lowest_mapped_region_then_first_line(spark):
    duplicates = [
        (None, "1"),
        ("CVIS", "2"),
        ("CMIN", None),
        ("CMIN", "7"),
        ("CMIN", "3"),
    ]
    raw_df = lines(
        spark,
        *[
            {"region_name": region, "marginal_price": price}
            for region, price in duplicates
        ],
    )
    clean_df = cleaning.clean_prices(raw_df.repartition(5), RUN_TIME)
    assert collect_sorted_rows(clean_df, "region_name", "marginal_price") == [
        ("Mindanao", 7.0)
    ]


def test_skips_updates_to_existing_keys_but_keeps_late_arriving_rows(spark):
    existing_df = create_prices_df(
        spark,
        [
            {
                "resource_name": " A\t",
                "time_interval": at("2024-04-01 00:05:00.9"),
                "marginal_price": None,
            }
        ],
    )
    raw_df = lines(spark, {}, {"resource_name": "a"}, {"time_interval": "1/1/2020"})
    new_df = cleaning.new_rows_only(
        cleaning.clean_prices(raw_df, RUN_TIME), existing_df
    )
    assert collect_sorted_rows(new_df, "resource_name", "time_interval") == [
        ("A", at("2020-01-01")),
        ("a", at("2024-04-01 00:05")),
    ]


def test_high_water_mark_ignores_incomplete_keys(spark):
    prices_df = create_prices_df(
        spark, [{}, {"resource_name": " ", "time_interval": at("2030-01-01")}]
    )
    assert collect_sorted_rows(cleaning.high_water_mark(prices_df)) == [
        (at("2024-04-01 00:05"),)
    ]


def test_enrichment_uses_first_lookup_entry_even_if_incomplete(spark, join_strategy):
    lookup = labels(
        spark,
        ("a 1", "P", "U", "L", " ", "O"),
        ("A1", *"PULFO"),
        ("B", *"PULFO"),
        (" ", *"PULFO"),
    )
    prices_df = create_prices_df(
        spark, [{"resource_name": name} for name in ("A1 ", "b", "b", None)]
    )
    enriched_df = enrichment.enrich_prices(prices_df, lookup)
    assert enriched_df.columns == [*PUBLISHED_COLUMNS, "row_id"]
    assert collect_sorted_rows(enriched_df, "resource_name", "plant_name", "fuel") == [
        ("", "", ""),
        ("A1", "P", ""),
        *[("b", "P", "F")] * 2,
    ]
    assert collect_sorted_rows(enrichment.find_unmatched_names(enriched_df)) == [
        ("",),
        ("A1",),
    ]


def test_re_enriches_published_table_from_current_lookup(spark):
    lookup = labels(spark, ("A", *"PULFO"))
    enriched_df = enrichment.enrich_prices(create_prices_df(spark, [{}]), lookup)
    assert collect_sorted_rows(
        enrichment.enrich_prices(rename_columns(enriched_df), lookup)
    ) == collect_sorted_rows(enriched_df)
    assert collect_sorted_rows(
        enrichment.enrich_prices(rename_columns(enriched_df), labels(spark)),
        *ATTRIBUTES,
    ) == [("",) * 5]
