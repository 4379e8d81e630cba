"""Tests for downloads, scans, workbooks and sheets. Malformed files are synthetic."""

import base64
import csv
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, dayofmonth, raise_error, spark_partition_id, when

from headroom.layouts import PUBLISHED_COLUMNS, RAW_COLUMNS
from headroom.market import FALLBACK_BASE_PATH
from headroom.sources import downloads, grids, listing, workbooks
from headroom.sources.ranges import (
    Scan,
    load_date_range,
    get_scanned_files,
    stop_after_gap,
)
from headroom.sources.sheets import infer_layout, load_stored_table
from tests.support import (
    at,
    build_csv_body,
    create_download_log_df,
    create_df,
    parse_date,
    collect_sorted_rows,
    sheets,
    create_workbook_df,
)

LOOKUP_HEADERS = [
    "Full resource name",
    "Plant",
    "Unit",
    "Province",
    "Fuel type",
    "Owner",
]
REQUEST_SCHEMA = "request_id int, feed_id int, run_date date, start_date date, end_date date, max_days int, missing_limit int"
PAGE_SCHEMA = (
    "page_id bigint, feed_id bigint, crawled_at timestamp_ntz, url string, html string"
)


def test_base_path_uses_fallback_unless_first_link_is_valid(spark):
    pages = [
        "md_file=L2QvZi5jc3Y=",
        "md_file=a md_file=L2QvZi5jc3Y=",
        "md_file=/w==",
        "md_file=L2QvZi5jc3Y",
        None,
    ]
    base_paths_df = listing.discover_base_paths(
        create_df(spark, "page_id int, html string", list(enumerate(pages)))
    )
    assert [row[1:] for row in collect_sorted_rows(base_paths_df)] == [
        ("/d/", False),
        *[(FALLBACK_BASE_PATH, True)] * 4,
    ]


def test_long_base64_token_has_no_line_breaks(spark):
    dates_df = create_df(
        spark, "feed_id bigint, file_date date", [(1, parse_date("2024-01-05"))] * 2
    )
    path = f"{FALLBACK_BASE_PATH}MP_RESERVE_20240105.csv"
    token = base64.b64encode(path.encode()).decode()
    expected = (
        1,
        parse_date("2024-01-05"),
        2,
        path,
        token,
        f"https://market.example/reserve/?md_file={token}",
    )
    assert collect_sorted_rows(
        listing.build_file_manifest(dates_df, create_df(spark, PAGE_SCHEMA, []))
    ) == [expected]


def test_classifies_file_state_from_http_response(spark):
    expected_by_response = {
        (200, "h\n" + "x" * 298): ("short", None),
        (200, "h\n" + "x" * 297 + "ñ"): ("present", 1),
        (404, build_csv_body("1")): ("failed", None),
        (None, None): ("failed", None),
        (200, build_csv_body(" \t")): ("empty", None),
        (200, build_csv_body("1,2,3", header="a,b")): ("malformed", None),
        (200, build_csv_body('1,"open', header="a,b")): ("malformed", None),
        (200, build_csv_body('"1,\n\n2",6" pipe', "", "EOF", header='\ufeff"a",b')): (
            "present",
            2,
        ),
    }
    log_df = create_df(
        spark,
        downloads.LOG_SCHEMA,
        [
            (n, n, parse_date("2024-01-01"), at("2024-01-01"), *response)
            for n, response in enumerate(expected_by_response)
        ],
    )
    file_states = collect_sorted_rows(
        downloads.mark_available(log_df), "fetch_id", "file_state", "n_rows"
    )
    assert [row[1:] for row in file_states] == list(expected_by_response.values())


def test_later_invalid_fetch_supersedes_earlier_valid_fetch(spark):
    log_df = create_download_log_df(
        spark,
        [
            ("2024-01-01", "try later", "2024-01-03"),
            ("2024-01-01", build_csv_body("1"), "2024-01-02"),
        ],
    )
    assert collect_sorted_rows(downloads.read_daily_csv(log_df)) == []


def test_csv_columns_are_aligned_by_header(spark):
    bodies = [
        build_csv_body(
            " A ,1,2", '"N/A"', header="RESOURCE_NAME,Marginal_Price,marginal_price"
        ),
        build_csv_body(
            '3,"B ""x"", y",CLUZ', header="marginal_price,resource_name, region_name"
        ),
    ]
    records_df = downloads.read_daily_csv(
        create_download_log_df(spark, list(zip(["2024-01-01", "2024-01-02"], bodies)))
    )
    assert collect_sorted_rows(
        records_df, "line_no", "resource_name", "marginal_price", "region_name"
    ) == [
        (1, " A ", "1", None),
        (1, 'B "x", y', "3", None),
        (2, None, None, None),
    ]


def test_raw_tables_are_unioned_by_name(spark):
    daily_dfs = [
        create_df(spark, "Resource_Name string, b int", [("A", 1)]),
        create_df(spark, "c int, B int", [(3, 2)]),
    ]
    assert collect_sorted_rows(
        downloads.union_days(spark, daily_dfs), "resource_name", "b", "c"
    ) == [("A", 1, None), (None, 2, 3)]
    assert downloads.union_days(spark, []).columns == list(RAW_COLUMNS)


@pytest.mark.parametrize(
    "scan, days",
    [
        (Scan.lookback(parse_date("2024-01-30")), [15, 16, 17, 27, 28, 29, 30]),
        (Scan.lookback(parse_date("2024-01-30"), missing_limit=9), [27, 28, 29, 30]),
        (Scan.lookback(parse_date("2024-01-30"), missing_limit=0), [30]),
        (Scan.lookback(parse_date("2024-01-30"), max_days=2), [29, 30]),
        (Scan.lookback(parse_date("2024-01-14")), []),
        (Scan(parse_date("2024-01-04"), parse_date("2024-01-15")), [4, 15]),
        (Scan(parse_date("2024-01-17"), parse_date("2024-01-15")), []),
    ],
)
def test_scan_respects_date_range_and_missing_day_limit(spark, scan, days):
    log_df = create_download_log_df(
        spark,
        [
            (f"2024-01-{day:02}", build_csv_body("1"))
            for day in (1, 2, 3, 4, 15, 16, 17, 27, 28, 29, 30)
        ],
    )
    assert [
        date.day
        for (date,) in collect_sorted_rows(get_scanned_files(log_df, scan), "file_date")
    ] == days


def test_files_of_single_feed_are_distributed_across_partitions(
    spark, configure, join_strategy
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    log_df = create_download_log_df(
        spark, [(f"2024-01-{day:02}", build_csv_body("1")) for day in range(1, 31)]
    )
    partition_counts_df = (
        get_scanned_files(log_df, Scan.lookback(parse_date("2024-01-30")))
        .groupBy(spark_partition_id())
        .count()
    )
    sizes = [size for _, size in partition_counts_df.collect()]
    assert sum(sizes) == 30 and len(sizes) == 4 and max(sizes) < 15


def test_lookback_reads_only_landing_files_in_its_window(spark, tmp_path):
    days = [parse_date("2024-01-01") + timedelta(days=n) for n in range(200)]
    for day in days:
        (tmp_path / f"MP_RESERVE_{day:%Y%m%d}.csv").write_text(build_csv_body("1"))
    log_df = downloads.read_landing_folder(spark, str(tmp_path))
    for day in days[:-30]:
        (tmp_path / f"MP_RESERVE_{day:%Y%m%d}.csv").unlink()
    assert (
        downloads.parse_file_records(
            get_scanned_files(log_df, Scan.lookback(days[-1]))
        ).count()
        == 30
    )


@pytest.mark.parametrize("job", [stop_after_gap, load_date_range])
def test_bodies_outside_requested_range_are_not_read(
    spark, tmp_path, job, join_strategy
):
    files_df = create_download_log_df(
        spark,
        [("2024-01-01", build_csv_body("1")), ("2024-01-30", build_csv_body("1"))],
    )
    files_df.write.parquet(str(tmp_path / "log"))
    guarded_body = when(dayofmonth("file_date") == 30, col("body")).otherwise(
        raise_error("an unrequested body")
    )
    log_df = spark.read.parquet(str(tmp_path / "log")).withColumn("body", guarded_body)
    assert (
        len(
            job(
                create_df(
                    spark,
                    REQUEST_SCHEMA,
                    [(1, 1, parse_date("2024-01-30"), None, None, 5, None)],
                ),
                log_df,
            ).collect()
        )
        == 1
    )


def test_rare_columns_beyond_max_columns_are_packed_into_json_column(spark):
    bodies = [
        build_csv_body("1,2,3", header="common,x,y"),
        build_csv_body("4", header="Common"),
        build_csv_body("5", header="z,common"),
    ]
    files_df = downloads.get_present_files(
        create_download_log_df(
            spark, [(f"2024-01-0{n}", body) for n, body in enumerate(bodies, 1)]
        )
    )
    assert collect_sorted_rows(
        downloads.parse_file_records_with_extras(files_df, max_columns=1),
        "common",
        "other_columns",
    ) == [("1", '{"x":"2","y":"3"}'), ("4", None), (None, '{"z":"5"}')]


def test_reads_landing_folder_as_download_log(spark, tmp_path):
    (tmp_path / "feed_id=7").mkdir()
    valid_csv = build_csv_body("A", header="resource_name").encode()
    files = {
        "feed_id=7/MP_RESERVE_20240102": valid_csv,
        "MP_RESERVE_20240103": valid_csv,
        "MP_RESERVE_20240104": valid_csv + b"\xff",
    }
    for name, content in (
        files | {"MP_RESERVE_latest": valid_csv, "notes": valid_csv}
    ).items():
        (tmp_path / f"{name}.csv").write_bytes(content)
    records_df = downloads.read_daily_csv(
        downloads.read_landing_folder(spark, str(tmp_path))
    )
    assert collect_sorted_rows(records_df, "feed_id", "file_date", "resource_name") == [
        (0, parse_date("2024-01-03"), "A"),
        (7, parse_date("2024-01-02"), "A"),
    ]


@pytest.mark.parametrize(
    "tabs, expected",
    [
        (
            [
                [LOOKUP_HEADERS[:2]],
                [["Title"], [], LOOKUP_HEADERS, ["A"]],
                [LOOKUP_HEADERS, ["A"], ["B"]],
            ],
            (1, 2, 6, "ok", ""),
        ),
        ([[LOOKUP_HEADERS[:5], ["A"]]], (0, 0, 5, "missing_columns", "operator_owner")),
        ([[LOOKUP_HEADERS, [" ", None]]], (0, 0, 6, "empty", "")),
        (
            [[LOOKUP_HEADERS[:3], *[[]] * 9, LOOKUP_HEADERS, ["A"]]],
            (0, 0, 3, "no_table", "location,fuel,operator_owner"),
        ),
    ],
)
def test_selects_and_validates_highest_scoring_tab(spark, tabs, expected):
    validation_df = workbooks.validate_workbooks(
        workbooks.select_best_tabs(create_workbook_df(spark, *tabs))
    )
    assert collect_sorted_rows(
        validation_df, "tab_index", "header_row", "score", "verdict", "missing_columns"
    ) == [expected]


def test_infers_layout_from_first_row(spark):
    filler = ["x"] * 10
    first_rows = [
        list(PUBLISHED_COLUMNS),
        filler,
        [*filler, " Rsvmkt", "HTTP://a", "t"],
        [*filler, "t", "s", "u"],
        ["x"] * 12,
    ]
    sheets_df = sheets(spark, *[[row] for row in first_rows])
    layouts = [
        layout
        for _, layout in collect_sorted_rows(
            infer_layout(sheets_df), "sheet_id", "layout"
        )
    ]
    assert layouts == ["headed", "clean", "published_old", "published", "unknown"]
    assert collect_sorted_rows(
        load_stored_table(sheets_df), "sheet_id", "ingested_at_utc", "fuel"
    ) == [(1, "x", ""), (2, "t", "x"), (3, "t", "x")]


def test_large_sheet_is_exported_as_part_files_and_read_back_in_order(
    spark, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    large_sheet = [[str(n % 13), "a\r\nb"] for n in range(100)]
    small_sheet = [[], [' "x", ', "007"], []]
    sheets_df = sheets(spark, large_sheet, small_sheet)
    grids.export_grids(
        sheets_df.repartition(3), str(tmp_path / "sheets"), rows_per_file=9
    )
    assert collect_sorted_rows(
        grids.read_grid(spark, str(tmp_path / "sheets"))
    ) == collect_sorted_rows(sheets_df)
    assert len(list(tmp_path.glob("sheets/sheet_id=0/part-*"))) >= 12
    (part_file,) = tmp_path.glob("sheets/sheet_id=1/part-*")
    assert list(csv.reader(part_file.open(newline=""))) == [[""], small_sheet[1], [""]]


def test_reads_csv_folder_as_workbook(spark, tmp_path):
    (tmp_path / "b list+más.csv").write_text(
        "\ufeffTitle\r\n\r\nPlant,Owner\r\n", encoding="utf-8"
    )
    (tmp_path / "a.csv").write_text("x")
    assert collect_sorted_rows(
        grids.read_workbook(spark, str(tmp_path)),
        "tab_index",
        "tab_name",
        "row_no",
        "cells",
    ) == [
        (0, "a", 0, ["x"]),
        (1, "b list+más", 0, ["Title"]),
        (1, "b list+más", 1, [""]),
        (1, "b list+más", 2, ["Plant", "Owner"]),
    ]


def test_grid_to_table_promotes_row_to_header(spark):
    table_df = grids.grid_to_table(
        sheets(spark, [["Title"], ["a.b", "c", "c"], ["1"], [" ", ""], list("2345")]),
        header_row=1,
    )
    assert table_df.columns == ["row_no", "a.b", "c", "c_1"]
    assert collect_sorted_rows(table_df) == [(2, "1", "", ""), (4, "2", "3", "4")]
    assert collect_sorted_rows(grids.grid_to_table(sheets(spark))) == []


def test_headers_differing_only_in_case_can_be_written_to_parquet(spark, tmp_path):
    grids.grid_to_table(
        sheets(spark, [["Location", "location"], ["a", "b"]])
    ).write.parquet(str(tmp_path / "table"))
    row = spark.read.parquet(str(tmp_path / "table")).first()
    assert row.asDict() == {"row_no": 1, "Location": "a", "location_1": "b"}
