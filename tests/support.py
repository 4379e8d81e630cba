"""Shared test helpers for building small DataFrames and comparing results."""

import contextlib
import io
import math
import os
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from headroom.layouts import CLEAN_SCHEMA, RAW_COLUMNS
from headroom.sources.dataset import TABLES
from headroom.sources.downloads import LOG_SCHEMA


def dataset(scale_factor: str) -> str:
    """Return the directory of the test dataset with the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the datasets sf0.001 and sf0.01",
            returncode=4,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def parse_date(text: str) -> date:
    return date.fromisoformat(text)


def create_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def _sort_key(row: tuple) -> tuple:
    exact_key = [
        (value is None, str(type(value)), value)
        for value in row
        if not isinstance(value, (float, list))
    ]
    return exact_key, [
        f"{value:.6e}" if isinstance(value, float) else repr(value) for value in row
    ]


def _to_sorted_tuples(table: pa.Table) -> list[tuple]:
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    return _to_sorted_tuples((df.select(*columns) if columns else df).toArrow())


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-8) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match in any order, tolerating float differences caused by summation order."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for left, right in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(left) == len(right) and all(
            map(_is_close, left, right)
        ), f"{left} instead of {right}"


def run_duckdb_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL query in DuckDB against the tables of a dataset."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    actual = df.toArrow()
    expected = run_duckdb_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert_same_rows(_to_sorted_tuples(actual), _to_sorted_tuples(expected))


def apply_column_function(
    spark: SparkSession, function, inputs: list, input_type: str = "string"
) -> list:
    """Apply a column function to each input and return the results in input order."""
    df = create_df(spark, f"place int, value {input_type}", list(enumerate(inputs)))
    return [
        value
        for _, value in collect_sorted_rows(
            df.select("place", function(df["value"]).alias("result"))
        )
    ]


def create_prices_df(spark: SparkSession, overrides: list[dict]) -> DataFrame:
    """Create a prices DataFrame by applying each dict of overrides to a default row."""
    defaults = {
        "time_interval": at("2024-04-01 00:05"),
        "region_name": "Luzon",
        "commodity_type": "Dispatchable",
        "resource_name": "A",
        "marginal_price": 1000.0,
    }
    records = [
        {"row_id": row_id, **defaults, **row} for row_id, row in enumerate(overrides)
    ]
    return create_df(spark, f"row_id bigint, {CLEAN_SCHEMA}", records)


def build_csv_body(*records: str, header: str = ",".join(RAW_COLUMNS).upper()) -> str:
    """Build a daily CSV body, padded with blank lines so that it is not mistaken for an error response."""
    return "\n".join([header, *records]) + "\n" * 300


def create_download_log_df(spark: SparkSession, files: list[tuple]) -> DataFrame:
    """Create a log of successful fetches for feed 1 from (date, body[, fetch time]) tuples."""
    rows = [
        (
            fetch_id,
            1,
            parse_date(file_date),
            at(fetched_at[0] if fetched_at else f"{file_date} 20:00"),
            200,
            body,
        )
        for fetch_id, (file_date, body, *fetched_at) in enumerate(files)
    ]
    return create_df(spark, LOG_SCHEMA, rows)


def create_workbook_df(spark: SparkSession, *tabs: list[list[str]]) -> DataFrame:
    rows = [
        (1, index, f"Tab {index}", row_no, cells)
        for index, tab in enumerate(tabs)
        for row_no, cells in enumerate(tab)
    ]
    return create_df(
        spark,
        "book_id bigint, tab_index int, tab_name string, row_no bigint, cells array<string>",
        rows,
    )


def sheets(spark: SparkSession, *grids: list[list[str]]) -> DataFrame:
    rows = [
        (sheet_id, row_no, cells)
        for sheet_id, grid in enumerate(grids)
        for row_no, cells in enumerate(grid)
    ]
    return create_df(spark, "sheet_id bigint, row_no bigint, cells array<string>", rows)


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def corrupt_files(directory: str, pattern: str) -> None:
    """Deliberately corrupt the test files matching a glob pattern, so that any job that reads one fails."""
    files = list(Path(directory).glob(pattern))
    assert files
    for file in files:
        file.write_bytes(b"deliberately corrupted")
