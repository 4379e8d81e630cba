"""End-to-end CLI tests, from raw CSV files to a published export."""

import csv
from pathlib import Path

import pytest

from headroom.cli import main
from tests.support import build_csv_body, dataset


def test_loads_publishes_and_exports_csv_files(spark, tmp_path, capsys):
    landing_dir = tmp_path / "landing"
    lookup_dir = tmp_path / "lookup"
    landing_dir.mkdir()
    lookup_dir.mkdir()
    (landing_dir / "MP_RESERVE_20240430.csv").write_text(
        build_csv_body("4/30/2024 0:05,CLUZ,Dr,GEN,A,12.5")
    )
    (lookup_dir / "Resources.csv").write_text(
        "Register\nResource,Plant,Unit,Province,Fuel,Owner\na,P,U,L,F,O\n"
    )
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]

    main(
        [
            "refresh",
            "--landing",
            str(landing_dir),
            "--workbook-csv",
            str(lookup_dir),
            "--run-time",
            "2024-05-01T07:00+08:00",
            *warehouse_args,
        ]
    )
    ingest_output, publish_output = capsys.readouterr().out.splitlines()
    assert "n_fetched=1, n_clean=1, n_appended=1, latest_before=None" in ingest_output
    assert "n_lookup=1, n_rows=1, n_unmatched=0" in publish_output
    main(["export-metadata", "--output", str(tmp_path / "metadata"), *warehouse_args])
    (metadata_file,) = Path(capsys.readouterr().out.strip()).glob("*.csv")
    assert "data_prep_rows,1\n" in metadata_file.read_text()
    main(
        [
            "ingest",
            "--landing",
            str(landing_dir),
            "--start",
            "2024-01-01",
            *warehouse_args,
        ]
    )
    assert "n_clean=1, n_appended=0" in capsys.readouterr().out
    main(["export-published", "--output", str(tmp_path / "export"), *warehouse_args])
    (export_file,) = Path(capsys.readouterr().out.strip()).glob("*.csv")
    (row,) = csv.DictReader(export_file.open())
    assert (row["Plant name"], row["marginal_price"], row["ingested_at_utc"]) == (
        "P",
        "12.5",
        "2024-04-30 23:00:00",
    )


def test_streams_new_csv_files_into_price_table(spark, tmp_path, capsys):
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    for batch_id, names in enumerate(["AB", "BC"]):
        batch_dir = tmp_path / "landing" / str(batch_id)
        batch_dir.mkdir(parents=True)
        records = [f"4/30/2024 0:05,CLUZ,Dr,GEN,{name},1" for name in names]
        (batch_dir / "MP_RESERVE_20240430.csv").write_text(build_csv_body(*records))
        main(
            ["ingest-arrivals", "--landing", str(tmp_path / "landing"), *warehouse_args]
        )
    main(["compact", *warehouse_args])
    assert capsys.readouterr().out.splitlines() == [
        "Appended 2 rows",
        "Appended 1 rows",
        "Kept 3 rows",
    ]


def test_imports_csv_sheets_and_exports_repaired_sheets(spark, tmp_path, capsys):
    sheets_dir = tmp_path / "sheets"
    lookup_dir = tmp_path / "lookup"
    sheets_dir.mkdir()
    lookup_dir.mkdir()
    (sheets_dir / "History.csv").write_text(
        "2024-01-01 00:05:00,Luzon,Dispatchable,Gen,A,12.5,FALSE,,,\n"
    )
    (lookup_dir / "Resources.csv").write_text(
        "Resource,Plant,Unit,Province,Fuel,Owner\na,P,U,L,F,O\n"
    )
    common_args = [
        "--sheets-csv",
        str(sheets_dir),
        "--warehouse",
        str(tmp_path / "warehouse"),
    ]
    main(["import-sheets", *common_args])
    assert "n_appended=1, n_left_out=0" in capsys.readouterr().out
    main(
        [
            "repair-sheets",
            "--workbook-csv",
            str(lookup_dir),
            "--output",
            str(tmp_path / "out"),
            *common_args,
        ]
    )
    (row,) = csv.DictReader(
        (tmp_path / "out/current/sheet_id=0/tab_name=data/rows-00000.csv").open()
    )
    assert (row["Plant name"], row["marginal_price"]) == ("P", "12.5")


def test_expire_lists_superseded_paths_from_previous_runs(
    spark, warehouse, capsys, start_new_run
):
    for n in (1, 2):
        warehouse.table("numbers").replace(spark.range(n))
    start_new_run()
    main(["expire", "--keep", "1", "--warehouse", warehouse.root])
    assert (
        capsys.readouterr().out.splitlines()[1:]
        == warehouse.table("numbers").unused_folders()
        != []
    )


def test_runs_predefined_query_by_name(spark, tmp_path):
    main(["query", "day_range", dataset("sf0.001"), "--output", str(tmp_path / "days")])
    assert not spark.read.parquet(str(tmp_path / "days")).isEmpty()
    with pytest.raises(SystemExit):
        main(["query", "load", dataset("sf0.001"), "--output", str(tmp_path / "other")])
