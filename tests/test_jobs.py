"""Test batch job outputs, idempotency and recovery from interrupted runs."""

import math
from pathlib import Path

import pytest
from pyspark.sql.functions import explode, lit

from headroom.layouts import (
    CLEAN_COLUMNS,
    DISPLAY_NAMES,
    LOOKUP_COLUMNS,
    PUBLISHED_COLUMNS,
    RAW_COLUMNS,
)
from headroom.operators.columns import MissingColumnsError
from headroom.plans import maintenance
from headroom.plans.catch_up import catch_up_daily_runs
from headroom.plans.exports import export_combined_csv
from headroom.plans.ingest import append_new_keys, backfill, run_ingest
from headroom.plans.migration import import_sheets
from headroom.plans.publish import (
    NoUsableLookupError,
    load_lookup,
    read_published,
    run_enrich,
)
from headroom.plans.refresh import daily_refresh
from headroom.plans.republish import republish_sheets
from headroom.plans.revisions import record_revisions
from headroom.plans.warehouse import Warehouse
from headroom.sources.ranges import Scan
from tests.support import (
    at,
    corrupt_files,
    build_csv_body,
    create_download_log_df,
    create_df,
    collect_sorted_rows,
    sheets,
    create_prices_df,
    create_workbook_df,
)

RUN_TIME = at("2024-04-30 23:00")
EXPECTED_HEADERS = [DISPLAY_NAMES.get(name, name) for name in PUBLISHED_COLUMNS]


def record(name, price=1, time="2024-04-01 00:05:00"):
    return f"{time},CLUZ,Dr,GEN,{name},{price}"


def create_incoming_lines_df(spark, *line_specs):
    """Create a DataFrame of raw lines for one key from (line_id, fetched_at, price) tuples."""
    schema = "line_id bigint, fetched_at timestamp_ntz, " + ", ".join(
        f"{name} string" for name in RAW_COLUMNS
    )
    return create_df(
        spark,
        schema,
        [
            (line_id, at(fetched_at), *record("A", price).split(","))
            for line_id, fetched_at, price in line_specs
        ],
    )


@pytest.fixture
def log(spark):
    return create_download_log_df(
        spark,
        [
            (
                "2024-04-30",
                build_csv_body(record("A", 5), record("B"), record("B", 2), "EOF"),
            )
        ],
    )


@pytest.fixture
def books(spark):
    return create_workbook_df(spark, [list(LOOKUP_COLUMNS), ["a", *"PULFO"]])


def read_metadata_labels(warehouse):
    return dict(collect_sorted_rows(warehouse.metadata.read(), "label", "label_value"))


def test_ingest_appends_new_keys_once_and_always_updates_metadata(
    spark, warehouse, log
):
    warehouse.prices.replace(create_prices_df(spark, [{}]).drop("row_id"))
    report = run_ingest(log, warehouse, RUN_TIME)
    assert (
        report.n_fetched,
        report.n_clean,
        report.n_appended,
        report.latest_before,
    ) == (4, 2, 1, at("2024-04-01 00:05"))

    rerun_report = run_ingest(log, warehouse, at("2024-05-08 16:00"))
    assert (
        rerun_report.n_clean,
        rerun_report.n_appended,
        rerun_report.latest_before,
    ) == (2, 0, at("2024-04-01 00:05"))
    assert collect_sorted_rows(
        warehouse.prices.read(), "resource_name", "marginal_price"
    ) == [("A", 1000.0), ("B", 1.0)]
    assert collect_sorted_rows(warehouse.metadata.read()) == [
        (0, "last_updated_utc", "2024-05-08 16:00:00"),
        (1, "last_updated_pht", "2024-05-09 00:00:00"),
    ]


def test_ingest_error_lists_missing_columns(spark, warehouse, log):
    missing_columns_log_df = create_download_log_df(
        spark, [("2024-04-30", build_csv_body("x", header=",".join(RAW_COLUMNS[:4])))]
    )
    with pytest.raises(
        MissingColumnsError, match="all fetched files: resource_name, marginal_price"
    ):
        run_ingest(missing_columns_log_df, warehouse, RUN_TIME)
    warehouse.prices.replace(create_prices_df(spark, [{}]).drop("resource_name"))
    with pytest.raises(MissingColumnsError, match="the price table: resource_name"):
        run_ingest(log, warehouse, RUN_TIME)
    assert not warehouse.metadata.exists()


def test_backfill_without_valid_rows_creates_empty_table(spark, warehouse):
    report = backfill(
        create_download_log_df(spark, [("2020-01-01", build_csv_body("EOF"))]),
        warehouse,
        RUN_TIME,
    )
    assert (report.n_fetched, report.n_clean, report.latest_before) == (1, 0, None)
    assert warehouse.prices.read().columns == list(CLEAN_COLUMNS)
    assert (
        warehouse.prices.read().isEmpty() and len(read_metadata_labels(warehouse)) == 2
    )


def test_append_aligns_new_rows_to_published_schema(spark, warehouse, books):
    run_enrich(create_prices_df(spark, [{}]), books, warehouse, RUN_TIME)
    warehouse.prices.replace(warehouse.published.read())
    assert (
        append_new_keys(
            warehouse.prices, create_prices_df(spark, [{}, {"resource_name": "a"}])
        ).commit.n_written
        == 1
    )
    assert warehouse.prices.read().columns == EXPECTED_HEADERS
    assert collect_sorted_rows(
        warehouse.prices.read(), "resource_name", "Plant name"
    ) == [("A", "P"), ("a", "")]


def test_catch_up_matches_sequential_daily_runs(
    spark, warehouse, tmp_path, stop_before_commit
):
    files = [
        ("2024-04-05", build_csv_body(record("BEHIND_A_GAP")), "2024-04-28 10:00"),
        ("2024-04-28", build_csv_body(record("CORRECTED", 1)), "2024-04-28 23:00"),
        ("2024-04-28", build_csv_body(record("SUPERSEDED")), "2024-04-28 23:01"),
        (
            "2024-04-28",
            build_csv_body(record("CORRECTED", 2), record("ADDED")),
            "2024-04-29 08:00",
        ),
        ("2024-04-20", build_csv_body("EOF"), "2024-04-29 08:00"),
        ("2024-04-12", build_csv_body("EOF"), "2024-04-30 08:00"),
        ("2024-03-31", build_csv_body(record("TOO_OLD")), "2024-04-30 08:00"),
        (
            "2024-04-30",
            build_csv_body(record("AFTER_THE_LAST_RUN")),
            "2024-04-30 23:30",
        ),
    ]
    daily_warehouse = Warehouse(spark, str(tmp_path / "day_by_day"))
    for run_time in ("2024-04-28 23:00", "2024-04-29 23:00", "2024-04-30 23:00"):
        run_ingest(
            create_download_log_df(
                spark, [file for file in files if file[2] <= run_time]
            ),
            daily_warehouse,
            at(run_time),
        )

    assert catch_up_daily_runs(create_download_log_df(spark, files[:3]), warehouse) == 1
    stop_before_commit("prices")
    with pytest.raises(InterruptedError):
        catch_up_daily_runs(create_download_log_df(spark, files), warehouse)
    assert catch_up_daily_runs(create_download_log_df(spark, files), warehouse) == 2
    assert collect_sorted_rows(warehouse.prices.read()) == collect_sorted_rows(
        daily_warehouse.prices.read()
    )
    assert read_metadata_labels(warehouse) == read_metadata_labels(daily_warehouse)


def test_publish_reports_all_unmatched_names_and_previews_first_fifty(
    spark, warehouse, books, join_strategy
):
    names = [f"N{n:02}" for n in range(60)]
    prices_df = create_prices_df(
        spark,
        [
            {"resource_name": name, "marginal_price": math.inf}
            for name in ["A", *reversed(names)]
        ],
    )
    report = run_enrich(prices_df, books, warehouse, RUN_TIME)
    assert (report.n_rows, report.n_unmatched, report.preview) == (61, 60, names[:50])
    assert warehouse.published.read().columns == EXPECTED_HEADERS
    assert [
        tuple(row)
        for row in read_published(warehouse)
        .select("resource_name", "marginal_price")
        .collect()
    ] == [(name, None) for name in ["A", *names]]
    assert collect_sorted_rows(warehouse.unmatched.read()) == list(zip(names))


def test_publish_validates_inputs_before_writing(spark, tmp_path, books):
    warehouse = Warehouse(spark, str(tmp_path))
    with pytest.raises(MissingColumnsError, match="marginal_price"):
        run_enrich(
            create_prices_df(spark, [{}]).drop("marginal_price"),
            books,
            warehouse,
            RUN_TIME,
        )
    with pytest.raises(NoUsableLookupError, match="missing_columns.*operator_owner"):
        run_enrich(
            create_prices_df(spark, [{}]),
            create_workbook_df(spark, [list(LOOKUP_COLUMNS[:5]), ["A"]]),
            warehouse,
            RUN_TIME,
        )
    assert list(tmp_path.iterdir()) == []


def test_no_usable_lookup_error_includes_all_rejected_workbooks(spark, warehouse):
    invalid_workbooks_df = create_workbook_df(spark, [["nothing"]]).withColumn(
        "book_id", explode(lit(list(range(8))))
    )
    with pytest.raises(NoUsableLookupError, match="None of 8 workbooks") as exc_info:
        load_lookup(invalid_workbooks_df, warehouse)
    assert collect_sorted_rows(exc_info.value.rejected, "book_id", "verdict") == [
        (n, "no_table") for n in range(8)
    ]


def test_publish_retains_two_table_versions(spark, warehouse, books):
    for _ in range(4):
        warehouse.published.replace(spark.range(1))
    run_enrich(create_prices_df(spark, [{}]), books, warehouse, RUN_TIME)
    table_path = Path(warehouse.published.path)
    assert (
        len(list(table_path.glob("write-*")))
        == len(list(table_path.glob("_commits/*.json")))
        == 2
    )


def test_rejected_workbooks_are_recorded(spark, warehouse):
    assert load_lookup(
        create_workbook_df(spark, [list(LOOKUP_COLUMNS[1:]), ["A"]]),
        warehouse,
        required=False,
    ).isEmpty()
    assert collect_sorted_rows(warehouse.table("rejected_workbooks").read()) == [
        (1, "Tab 0", "missing_columns", "resource_name")
    ]


@pytest.mark.parametrize("run_id", [None, "2024-04-30"])
def test_daily_refresh_recovers_from_interruption_at_each_write(
    spark, warehouse, log, books, stop_before_commit, run_id
):
    initial_commit = warehouse.published.replace(create_prices_df(spark, [{}]))
    for table_name in ("prices", "metadata", "published", "unmatched_resources"):
        assert warehouse.published.latest_commit() == initial_commit
        stop_before_commit(table_name)
        with pytest.raises(InterruptedError):
            daily_refresh(log, books, warehouse, RUN_TIME, run_id=run_id)
    daily_refresh(log, books, warehouse, RUN_TIME, run_id=run_id)

    assert collect_sorted_rows(
        read_published(warehouse), "resource_name", "fuel", "marginal_price"
    ) == [("A", "F", 5.0), ("B", "", 1.0)]
    assert [row[1:] for row in collect_sorted_rows(warehouse.metadata.read())] == [
        ("last_updated_utc", "2024-04-30 23:00:00"),
        ("last_updated_pht", "2024-05-01 07:00:00"),
        ("data_prep_last_updated_utc", "2024-04-30 23:00:00"),
        ("data_prep_last_updated_pht", "2024-05-01 07:00:00"),
        ("data_prep_rows", "2"),
        ("data_prep_unmatched_resources", "1"),
        ("reference_gsheet_id", "lookup_sheets"),
    ]


def test_combined_export_includes_all_columns_and_sorts_by_file_date(spark, tmp_path):
    log_df = create_download_log_df(
        spark,
        [
            (
                "2024-04-30",
                build_csv_body("new,a,b", header="resource_name,Note.1,note.1"),
            ),
            ("2024-04-29", build_csv_body("9, old ", header="FEED_ID,RESOURCE_NAME")),
        ],
    )
    assert (
        export_combined_csv(
            log_df, Scan.lookback(RUN_TIME.date().replace(month=1)), str(tmp_path)
        )
        is None
    )
    assert list(tmp_path.iterdir()) == []
    exported_df = export_combined_csv(
        log_df, Scan.lookback(RUN_TIME.date()), str(tmp_path)
    ).read()
    assert exported_df.columns == [
        "feed_id",
        "file_date",
        "line_no",
        *RAW_COLUMNS,
        "feed_id_1",
        "note.1",
        "note.1_1",
    ]
    assert [row[-5:] for row in exported_df.collect()] == [
        (" old ", None, "9", None, None),
        ("new", None, None, "a", "b"),
    ]


def test_republish_adds_header_and_preserves_extra_columns(spark, warehouse, books):
    header = ["Notes", *RAW_COLUMNS, "Fuel", "notes", "Marginal Price"]
    invalid_time_row = ["n", "bad", "r", "c", "k", "B", "2", "old"]
    valid_time_row = ["m", "1/1/2024", "r", "c", "k", " A", "1", "", "x", "y", "z"]
    sheets_df = sheets(
        spark,
        [header, invalid_time_row, [], valid_time_row],
        [list(CLEAN_COLUMNS)],
        [["of unknown", "width"]],
    )
    assert collect_sorted_rows(
        republish_sheets(sheets_df, load_lookup(books, warehouse), warehouse).read()
    ) == [
        (0, 0, [*EXPECTED_HEADERS, "notes", "notes_1", "marginal_price_1"]),
        (
            0,
            1,
            [
                "1/1/2024",
                "A",
                "P",
                "1",
                "U",
                "F",
                "c",
                "O",
                "r",
                "L",
                "",
                "",
                "",
                "m",
                "x",
                "y",
            ],
        ),
        (
            0,
            2,
            ["bad", "B", "", "2", "", "", "c", "", "r", "", "", "", "", "n", "", ""],
        ),
        (1, 0, EXPECTED_HEADERS),
    ]
    assert collect_sorted_rows(warehouse.table("unknown_sheets").read()) == [(2, 2, 1)]


def test_merge_corrections_is_idempotent_and_recovers_from_failed_write(
    spark, warehouse, stop_before_commit
):
    prices_table = warehouse.prices
    corrections_table = warehouse.table("corrections")
    prices_table.replace(
        create_prices_df(
            spark,
            [
                {},
                {"resource_name": "A ", "marginal_price": None},
                {"resource_name": "B"},
            ],
        ).drop("row_id")
    )
    original_rows = collect_sorted_rows(prices_table.read())
    lines_df = create_incoming_lines_df(
        spark, (1, "2024-04-03", 7), (2, "2024-04-02", 6), (3, "2024-04-04", "inf")
    )

    stop_before_commit("prices")
    with pytest.raises(InterruptedError):
        maintenance.merge_price_corrections(prices_table, lines_df, corrections_table)
    assert collect_sorted_rows(prices_table.read()) == original_rows
    assert (
        maintenance.merge_price_corrections(
            prices_table, lines_df, corrections_table
        ).n_written
        == 2
    )
    assert (
        maintenance.merge_price_corrections(
            prices_table, lines_df, corrections_table
        ).n_written
        == 0
    )
    assert collect_sorted_rows(
        prices_table.read(), "resource_name", "marginal_price"
    ) == [("A", 7.0), ("A ", 7.0), ("B", 1000.0)]


def test_compaction_is_idempotent(spark, warehouse, stop_before_commit):
    prices_table = warehouse.prices
    quarantine_table = warehouse.table("keyless")
    prices_table.replace(
        create_prices_df(
            spark,
            [
                {"resource_name": "A ", "marginal_price": None},
                {},
                {"commodity_type": " "},
            ],
        )
    )
    stop_before_commit("prices")
    with pytest.raises(InterruptedError):
        maintenance.compact_prices(prices_table, quarantine_table)
    assert prices_table.read().count() == 3
    for _ in range(2):
        maintenance.compact_prices(prices_table, quarantine_table)
        assert collect_sorted_rows(
            prices_table.read(), "row_id", "resource_name", "marginal_price"
        ) == [(0, "A", None)]
        assert collect_sorted_rows(quarantine_table.read(), "row_id") == [(2,)]


def test_merge_corrections_reads_only_affected_date_partitions(spark, warehouse):
    warehouse.prices.replace(
        create_prices_df(spark, [{}, {"time_interval": at("2024-03-01")}])
    )
    corrupt_files(warehouse.prices.path, "*/*=2024-03-01/*.parquet")
    lines_df = create_incoming_lines_df(spark, (1, "2024-04-03", 7))
    assert (
        maintenance.merge_price_corrections(
            warehouse.prices, lines_df, warehouse.table("corrections")
        ).n_written
        == 1
    )


def test_revision_history_is_unaffected_by_batching_and_replays(spark, warehouse):
    fetch_times = [
        "02 08:00",
        "02 08:00",
        "03 08:00",
        "04 08:00",
        "04 09:00",
        "04 10:00",
        "05 08:00",
        "06 08:00",
    ]
    quotes = [
        (n, f"2024-04-{fetch_times[n]}", price)
        for n, price in enumerate([9, 1, "1.0", 1, 2, 2, "inf", 1])
    ]
    history_table = warehouse.dated_table("history")
    for batch in (quotes[:4], quotes[4:], quotes[:6]):
        record_revisions(history_table, create_incoming_lines_df(spark, *batch))
    assert collect_sorted_rows(
        history_table.read(), "version_no", "marginal_price", "line_id", "valid_to"
    ) == [
        (1, 1.0, 1, at("2024-04-04 09:00")),
        (2, 2.0, 4, at("2024-04-06 08:00")),
        (3, 1.0, 7, None),
    ]


def test_later_loads_skip_keys_imported_from_sheets(spark, warehouse, log):
    def build_row(name, price, time="4/1/2024 0:05"):
        return [time, "", " Dispatchable", "gen", name, price]

    first_sheet = [list(RAW_COLUMNS), build_row("A", "N/A"), build_row("A", "2")]
    second_sheet = [
        list(RAW_COLUMNS),
        build_row("B ", "3"),
        build_row("A", "4"),
        build_row("C", "5", "?"),
    ]
    sheets_df = sheets(spark, first_sheet, second_sheet, [["unknown"]])
    report = import_sheets(sheets_df, warehouse)
    assert (report.n_keys, report.n_appended, report.n_left_out) == (2, 2, 1)
    assert collect_sorted_rows(
        warehouse.prices.read(),
        "resource_name",
        "marginal_price",
        "region_name",
        "resource_type",
    ) == [("A", None, None, "gen"), ("B", 3.0, None, "gen")]
    assert collect_sorted_rows(warehouse.table("unimported_rows").read()) == [
        (1, 3, "?", "C", " Dispatchable")
    ]
    assert collect_sorted_rows(warehouse.table("unknown_sheets").read()) == [(2, 1, 1)]
    assert (
        import_sheets(sheets_df, warehouse).n_appended
        == run_ingest(log, warehouse, RUN_TIME).n_appended
        == 0
    )
