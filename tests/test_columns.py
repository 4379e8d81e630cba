"""Tests for the operators that rename, select and reorder columns."""

import pytest
from pyspark.sql.types import StructType

from headroom.operators import columns
from tests.support import create_df, collect_sorted_rows


def headed(spark, *names):
    return spark.range(1).selectExpr(*map(str, range(len(names)))).toDF(*names)


def test_lowercase_columns_preserves_whitespace(spark):
    assert columns.lowercase_columns(headed(spark, " A", "B_c")).columns == [
        " a",
        "b_c",
    ]


def test_normalizes_column_names(spark):
    df = headed(spark, "Price (PHP/MW)", "Operator & Owner", "###")
    assert columns.normalize_columns(df).columns == [
        "price_php_mw",
        "operator_owner",
        "",
    ]


def test_duplicate_column_suffixes_do_not_collide(spark):
    assert columns.make_column_names_unique(
        headed(spark, "a", "a", "a_1", "a")
    ).columns == ["a", "a_1", "a_1_1", "a_2"]


def test_leftmost_alias_gets_canonical_name(spark):
    df = columns.canonicalize_columns(headed(spark, "Owner", "Operator", "Notes"))
    assert df.first().asDict() == {
        "operator_owner": 0,
        "operator_owner_1": 1,
        "notes": 2,
    }


def test_require_columns_reports_all_missing_columns(spark):
    with pytest.raises(
        columns.MissingColumnsError, match="Missing from the list: b, c"
    ):
        columns.require_columns(headed(spark, "a"), ["a", "b", "c"], "the list")


def test_selects_and_reorders_columns_with_special_characters(spark):
    df = headed(spark, "a.b", "c`d", "e", "f")
    assert collect_sorted_rows(columns.select_columns(df, ["c`d", "a.b"])) == [(1, 0)]
    assert columns.reorder_columns(df, ["f", "absent", "c`d"]).columns == [
        "f",
        "c`d",
        "a.b",
        "e",
    ]


def test_renames_restores_and_drops_columns_with_display_names(spark):
    renamed_df = columns.rename_columns(headed(spark, "plant_name", "fuel", "location"))
    assert renamed_df.columns == ["Plant name", "fuel", "Location"]
    assert columns.restore_column_names(renamed_df).columns == [
        "plant_name",
        "fuel",
        "location",
    ]
    assert columns.drop_columns(
        renamed_df, ["plant_name", "location", "absent"]
    ).columns == ["fuel"]


def test_aligns_to_target_schema(spark):
    df = create_df(spark, "extra int, price int", [(1, 2)])
    aligned_df = columns.align_to_schema(
        df, StructType.fromDDL("`Plant name` string, price double, flag boolean")
    )
    assert aligned_df.first().asDict() == {"Plant name": "", "price": 2.0, "flag": None}
