"""Tests for data quality reports and metadata tabs, using hand-computed results. Malformed inputs are synthetic."""

from pyspark.sql.functions import lit

from headroom.layouts import RAW_COLUMNS
from headroom.operators.metadata import METADATA_SCHEMA, upsert_metadata
from headroom.plans.catch_up import find_missed_files
from headroom.quality import feeds, lines, lookup
from headroom.quality.sheets import check_sheet_freshness
from tests.support import (
    at,
    build_csv_body,
    create_download_log_df,
    create_df,
    parse_date,
    collect_sorted_rows,
    sheets,
    create_prices_df,
)


def create_lookup_df(spark, entries):
    return create_df(spark, "resource_name string, plant_name string", entries)


def test_upsert_metadata_updates_first_match_only_and_is_idempotent(spark):
    metadata_df = create_df(
        spark,
        METADATA_SCHEMA,
        [(0, " k ", "1"), (1, "k", "2"), (2, "Z", "3"), (5, None, "4")],
    )
    updates = {"z": lit(8), "k": lit(9), "y": lit(7)}
    upserted_df = upsert_metadata(metadata_df, updates)
    assert collect_sorted_rows(upserted_df) == [
        (0, " k ", "9"),
        (1, "k", "2"),
        (2, "Z", "3"),
        (5, None, "4"),
        (6, "z", "8"),
        (7, "y", "7"),
    ]
    assert collect_sorted_rows(
        upsert_metadata(upserted_df, updates)
    ) == collect_sorted_rows(upserted_df)


def test_sheet_is_overdue_only_after_24_hours(spark):
    timestamp_rows = [
        (1, 0, "last_updated_utc", "2024-04-29 22:59:59"),
        (2, 0, "last_updated_utc", "2024-04-29 23:00:00"),
        (3, 0, "last_updated_utc", "2024-04-29 23:00:00"),
        (3, 1, "data_prep_last_updated_utc", "2024-04-29 23:00:00"),
        (4, 0, "last_updated_utc", None),
        (4, 1, "last_updated_utc", "2024-04-30 00:00:00"),
    ]
    metadata_df = create_df(
        spark, f"sheet_id bigint, {METADATA_SCHEMA}", timestamp_rows
    )
    report_df = check_sheet_freshness(
        metadata_df, sheets(spark, [["x"]]), at("2024-04-30 23:00")
    )
    expected = ["unknown", "load_overdue", "publish_behind", "ok", "unknown"]
    assert collect_sorted_rows(report_df, "sheet_id", "health") == list(
        enumerate(expected)
    )


def test_detects_outages_at_start_and_end_of_log(spark):
    responses = {
        1: "short",
        2: build_csv_body("1"),
        5: "short",
        13: build_csv_body("1"),
        14: build_csv_body("1"),
        16: "short",
    }
    log_df = create_download_log_df(
        spark, [(f"2024-01-{day:02}", body) for day, body in responses.items()]
    )
    assert collect_sorted_rows(feeds.find_feed_outages(log_df)) == [
        (1, parse_date("2024-01-01"), parse_date("2024-01-01"), 1, 0, False),
        (1, parse_date("2024-01-03"), parse_date("2024-01-12"), 10, 9, True),
        (1, parse_date("2024-01-15"), parse_date("2024-01-16"), 2, 1, False),
    ]


def test_revision_diff_compares_lines_as_multisets(spark):
    reordered_body = build_csv_body("b", "a", "a").replace("\n", "\r\n")
    bodies = [
        build_csv_body("a", "a", "b"),
        "short",
        reordered_body,
        build_csv_body("a", "c", "c", "c"),
        build_csv_body("a", "c", "c", "c"),
    ]
    log_df = create_download_log_df(spark, [("2024-01-01", body) for body in bodies])
    revisions_df = feeds.diff_file_revisions(log_df.union(log_df)).drop(
        "feed_id", "file_date"
    )
    assert collect_sorted_rows(revisions_df) == [
        (2, 0, False, 0, 0),
        (3, 2, False, 3, 2),
        (4, 3, True, 0, 0),
    ]


def test_reports_reason_for_files_missed_by_daily_loads(spark):
    fetch_times = {
        "03-31": "04-30 08:00",
        "04-01": "04-30 08:00",
        "04-29": "04-29 08:00",
        "04-30": "04-30 23:30",
    }
    log_df = create_download_log_df(
        spark,
        [
            (f"2024-{day}", build_csv_body("1"), f"2024-{time}")
            for day, time in fetch_times.items()
        ],
    )
    assert collect_sorted_rows(find_missed_files(log_df), "file_date", "reason") == [
        (parse_date("2024-03-31"), "too_late"),
        (parse_date("2024-04-01"), "behind_outage"),
        (parse_date("2024-04-30"), "not_due"),
    ]


def test_every_line_is_either_accepted_or_quarantined(spark, join_strategy):
    schema = "line_id bigint, feed_id bigint, file_date date, " + ", ".join(
        f"{name} string" for name in RAW_COLUMNS
    )
    conflicting_lines = [
        (1, None, "5"),
        (2, "CVIS", "5.0"),
        (2, "CVIS", "5.0"),
        (3, "CLUZ", "TBD"),
        (3, "CLUZ", "TBD"),
    ]
    rows = [
        (
            line_id,
            1,
            parse_date("2024-01-01"),
            "1/1/2024",
            region,
            "Dr",
            "GEN",
            "A",
            price,
        )
        for line_id, region, price in conflicting_lines
    ]
    raw_df = create_df(spark, schema, rows)
    rejected = collect_sorted_rows(
        lines.find_rejected_lines(raw_df),
        "line_id",
        "marginal_price",
        "reason",
        "winner_line_id",
    )
    assert rejected == [(1, "5", "duplicate_key", 2), (3, "TBD", "bad_price", None)]
    conflicts = collect_sorted_rows(
        lines.find_key_conflicts(raw_df),
        "n_lines",
        "n_prices",
        "n_regions",
        "kept_region",
    )
    assert conflicts == [(2, 1, 2, "Visayas")]
    assert collect_sorted_rows(
        lines.run_counts(raw_df, create_prices_df(spark, []))
    ) == [(5, 3, 1, 1, 0, 0, None, at("2024-01-01"))]


def test_suggests_only_lookup_names_without_prices(spark):
    prices_df = create_prices_df(
        spark,
        [
            {"resource_name": name}
            for name in ("niño_g01", "NIÑO_G02", "ELSEWHERE", None)
        ],
    )
    lookup_df = create_lookup_df(
        spark,
        [(name, None) for name in ("NIÑO_G02", "NINO_G01", "AINO_G01", "AINO_G09")],
    )
    suggestions = collect_sorted_rows(
        lookup.suggest_lookup_matches(prices_df, lookup_df)
    )
    assert suggestions == [("ELSEWHERE", None, None, 0), ("NIÑO_G01", "NINO_G01", 1, 2)]


def test_renamed_plant_links_two_sites_into_one_cluster(spark):
    entries = [
        ("C", "Old name"),
        ("b", "OLDNAME"),
        ("B", "New name"),
        ("A", "New name"),
        ("D", " "),
        ("E", None),
    ]
    clusters = collect_sorted_rows(
        lookup.cluster_resources_by_plant(
            create_lookup_df(spark, [*entries, (" ", "New name")])
        )
    )
    assert clusters == [
        ("A", "A", 3, 2),
        ("B", "A", 3, 2),
        ("C", "A", 3, 2),
        ("D", "D", 1, 0),
        ("E", "E", 1, 0),
    ]
