"""Tests for CSV exports as read by downstream consumers that do not use this library."""

import csv
import math
from pathlib import Path

import pytest
from pyspark.sql.functions import assert_true, col

from headroom.layouts import (
    DISPLAY_NAMES,
    LOOKUP_COLUMNS,
    PUBLISHED_COLUMNS,
    REQUIRED_PRICE_COLUMNS,
)
from headroom.plans import queries
from headroom.plans.exports import (
    SHEET_TAB_KEY,
    export_for_spreadsheet,
    export_repaired_sheets,
)
from headroom.plans.publish import load_lookup
from headroom.sources.csv_files import CsvExport, write_csv
from headroom.sources.filesystem import Folder
from headroom.sources.grids import export_grids, read_grid
from headroom.statements import load_statement
from tests.support import (
    at,
    create_df,
    collect_sorted_rows,
    run_duckdb_sql,
    sheets,
    create_prices_df,
    create_workbook_df,
)


def read_csv_files(folder):
    return [
        list(csv.reader(path.open(newline="", encoding="utf-8")))
        for path in sorted(Path(folder).rglob("*.csv"))
    ]


def test_special_characters_round_trip_through_csv(spark, tmp_path):
    # Synthetic cell values that exercise quoting, escaping and encoding edge cases.
    values = [
        " a\t",
        '"',
        '""',
        "a,b",
        "a\nb",
        "a\r\nb",
        "a\r",
        "\\",
        '\\"',
        "#x",
        "\ufeffx",
        "ñ",
        "007",
        " ",
        "\0",
    ]
    rows = [(value, n, value) for n, value in enumerate([*values, "", None])]
    df = create_df(
        spark, "first string, id int, last string", [*rows, ("no id", None, "")]
    )
    assert collect_sorted_rows(
        write_csv(df, str(tmp_path / "export")).read()
    ) == collect_sorted_rows(df)


def test_write_csv_skips_empty_dataframe(spark, tmp_path):
    assert write_csv(spark.range(0), str(tmp_path / "export")) is None
    assert list(tmp_path.iterdir()) == []


def test_spreadsheet_chunks_are_bounded_ordered_and_sanitized(spark, tmp_path):
    prices = [math.nan, math.inf, None, 0.0, 2.5]
    prices_df = create_prices_df(
        spark,
        [
            {"marginal_price": price, "time_interval": at("2024-03-10 02:30:00.9")}
            for price in prices
        ],
    )
    df = prices_df.select("row_id", "time_interval", "marginal_price").repartition(3)
    files = read_csv_files(
        export_for_spreadsheet(df, ["row_id"], str(tmp_path), rows_per_file=2).folder
    )
    assert all(records[0] == df.columns and len(records) <= 3 for records in files)
    expected = [
        [str(n), "2024-03-10 02:30:00", price]
        for n, price in enumerate(["", "", "", "0.0", "2.5"])
    ]
    assert [record for records in files for record in records[1:]] == expected
    export_for_spreadsheet(df.limit(0), ["row_id"], str(tmp_path))
    assert read_csv_files(tmp_path) == [[df.columns]]


def test_export_overwrites_only_on_success_and_preserves_unrelated_files(
    spark, tmp_path
):
    export = CsvExport(spark, str(tmp_path)).replace(spark.range(10))
    unrelated_files = [tmp_path / "notes.txt", tmp_path / "current" / "_notes.txt"]
    for file in unrelated_files:
        file.write_text("mine")
    with pytest.raises(Exception, match="broken row"):
        export.replace(
            spark.range(0, 100, 1, 1).filter(
                assert_true(col("id") < 99, "broken row").isNull()
            )
        )
    assert spark.read.csv(str(tmp_path / "current"), header=True).count() == 10
    export.replace(spark.range(0, 3, 1, 1))
    assert read_csv_files(tmp_path) == [[["id"], ["0"], ["1"], ["2"]]]
    assert sorted(path.name for path in tmp_path.iterdir()) == ["current", "notes.txt"]
    assert [file.read_text() for file in unrelated_files] == ["mine", "mine"]


def test_export_from_previous_run_is_archived_not_deleted(
    spark, tmp_path, start_new_run
):
    CsvExport(spark, str(tmp_path)).replace(spark.range(0, 10, 1, 1))
    start_new_run()
    CsvExport(spark, str(tmp_path)).replace(spark.range(0, 3, 1, 1))
    assert (
        spark.read.csv(str(tmp_path), header=True, recursiveFileLookup=True).count()
        == 3
    )
    assert sorted(map(len, read_csv_files(tmp_path))) == [4, 11]


def test_refuses_to_overwrite_non_export_folder(spark, tmp_path):
    (tmp_path / "current").mkdir()
    with pytest.raises(FileExistsError, match="not an export"):
        write_csv(spark.range(1), str(tmp_path))


def test_writes_repaired_sheets_and_metadata_to_fixed_paths(spark, warehouse, tmp_path):
    dimension = load_lookup(
        create_workbook_df(spark, [list(LOOKUP_COLUMNS), ["a", *"PULFO"]]), warehouse
    )
    header = [*REQUIRED_PRICE_COLUMNS, "Notes", "Resource key"]
    sheets_df = sheets(
        spark,
        [header, ["t", "r", "c", "B", "1", ' say "hi",\nñ']],
        [["unknown"]],
        [header[:5]],
    )
    schema = "sheet_id bigint, row_no bigint, label string, label_value string"
    metadata_df = create_df(
        spark,
        schema,
        [(0, 2, None, None), (0, 5, "data_prep_rows", "7"), (1, 0, "kept", "out")],
    )
    folder = export_repaired_sheets(
        sheets_df,
        metadata_df,
        dimension,
        warehouse,
        at("2024-04-30 23:00"),
        str(tmp_path / "out"),
    )

    def read_tab(sheet_id, name):
        return list(
            csv.reader(
                open(
                    f"{folder}/sheet_id={sheet_id}/tab_name={name}/rows-00000.csv",
                    newline="",
                )
            )
        )

    display_names = [DISPLAY_NAMES.get(name, name) for name in PUBLISHED_COLUMNS]
    assert read_tab(0, "data") == [
        [*display_names, "notes"],
        [*"t,B,,1,,,c,,r,,,,".split(","), ' say "hi",\nñ'],
    ]
    assert read_tab(2, "data") == [display_names] and len(read_csv_files(folder)) == 4
    last_updated_row = ["data_prep_last_updated_utc", "2024-04-30 23:00:00"]
    assert read_tab(0, "metadata")[:3] == [
        ["", ""],
        ["data_prep_rows", "1"],
        last_updated_row,
    ]
    assert [
        dict(read_tab(n, "metadata"))["data_prep_unmatched_resources"] for n in (0, 2)
    ] == ["1", "0"]
    assert collect_sorted_rows(read_grid(spark, folder, SHEET_TAB_KEY))[1:4] == [
        (0, "data", 1, read_tab(0, "data")[1]),
        (0, "metadata", 0, []),
        (0, "metadata", 1, ["data_prep_rows", "1"]),
    ]


def test_exported_sheets_contain_republished_rows_and_run_metadata(spark, odd_dataset):
    exported = collect_sorted_rows(queries.export_repaired_sheets(spark, odd_dataset))

    def get_exported_rows(tab_name, width, start_row):
        tab_rows = (
            row for row in exported if row[1] == tab_name and row[2] >= start_row
        )
        return [
            (sheet_id, *(cells + [""] * width)[:width])
            for sheet_id, _, _, cells in tab_rows
        ]

    def get_expected_rows(name):
        rows = sorted(
            tuple(row.values())
            for row in run_duckdb_sql(load_statement(name), odd_dataset).to_pylist()
        )
        return [
            (row[0], *(cell or "" for cell in row[2:]))
            for row in rows
            if row[0] in valid_sheet_ids
        ]

    layouts = run_duckdb_sql(load_statement("infer_layout"), odd_dataset).to_pylist()
    valid_sheet_ids = {row["sheet_id"] for row in layouts if row["layout"] != "unknown"}
    assert get_exported_rows(
        "data", len(PUBLISHED_COLUMNS), start_row=1
    ) == get_expected_rows("republish_sheets")
    assert get_exported_rows("metadata", 2, start_row=0) == get_expected_rows(
        "run_metadata"
    )


def test_export_avoids_per_file_renames(spark, odd_dataset, monkeypatch):
    rename, new_names = Folder.rename, []
    monkeypatch.setattr(
        Folder,
        "rename",
        lambda folder, old, new: (new_names.append(new), rename(folder, old, new)),
    )
    assert queries.export_repaired_sheets(spark, odd_dataset).count() > 0
    assert "current" in new_names and not [
        name for name in new_names if name.endswith(".csv")
    ]


@pytest.mark.parametrize("is_mounted", [True, False])
def test_splits_long_tab_with_row_gaps_into_consecutive_files(
    spark, tmp_path, monkeypatch, is_mounted
):
    if not is_mounted:
        monkeypatch.setattr(Folder, "mounted_path", lambda folder: None)
    rows = [(7, row_no, [f"ñ{row_no}", 'a,\n"b"']) for row_no in (0, 1, 10, 11, 40)]
    grid_df = create_df(spark, "sheet_id long, row_no long, cells array<string>", rows)
    folder = tmp_path / "my tabs"
    export_grids(grid_df.repartition(3), str(folder), rows_per_file=2, as_csv=True)
    assert Folder(spark, str(folder / "sheet_id=7")).tree() == [
        f"rows-0000{n}.csv" for n in range(3)
    ]
    assert [record for records in read_csv_files(folder) for record in records] == [
        cells for _, _, cells in rows
    ]
    assert collect_sorted_rows(read_grid(spark, str(folder))) == [
        (7, n, row[2]) for n, row in enumerate(rows)
    ]
