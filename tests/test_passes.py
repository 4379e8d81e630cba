"""Test input scan counts for jobs and the handling of edge-case rows in scans shared by several steps."""

import math
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, expr, spark_partition_id, to_date, when

from headroom.functions.times import extract_date_text, parse_timestamp
from headroom.layouts import LOOKUP_COLUMNS, RAW_COLUMNS
from headroom.operators import periods
from headroom.operators.frequent_keys import HOT_KEY_ROW_THRESHOLD
from headroom.plans import maintenance
from headroom.plans.publish import load_lookup, read_published_in_order, run_enrich
from headroom.plans.refresh import daily_refresh
from tests.support import (
    at,
    create_download_log_df,
    create_df,
    parse_date,
    get_query_plan,
    collect_sorted_rows,
    create_prices_df,
    apply_column_function,
    create_workbook_df,
)

RUN_TIME = at("2024-04-30 23:00")
LINE_SCHEMA = ", ".join(
    [
        "line_id long, fetched_at timestamp_ntz",
        *(f"{name} string" for name in RAW_COLUMNS),
    ]
)


@pytest.fixture
def plans(spark, configure, monkeypatch):
    """Capture the query plan of every DataFrame that is collected, checkpointed or written to Parquet."""
    configure("spark.sql.maxMetadataStringLength", "1000")
    captured_plans = []
    dataframe_cls = type(spark.range(0))
    for target_cls, method_name in (
        (dataframe_cls, "collect"),
        (dataframe_cls, "checkpoint"),
        (DataFrameWriter, "parquet"),
    ):

        def capture_plan_and_call(
            self, *args, original_method=getattr(target_cls, method_name), **kwargs
        ):
            captured_plans.append(
                get_query_plan(self._df if isinstance(self, DataFrameWriter) else self)
            )
            return original_method(self, *args, **kwargs)

        monkeypatch.setattr(target_cls, method_name, capture_plan_and_call)
    return captured_plans


@pytest.fixture
def books(spark):
    return create_workbook_df(spark, [list(LOOKUP_COLUMNS), ["a", *"PULFO"]])


def count_scans_by_table(plans, warehouse):
    scans = [line for plan in plans for line in plan.splitlines() if "FileScan" in line]
    return Counter(
        line.partition(f"{warehouse.root}/")[2].partition("/")[0] for line in scans
    )


def write_and_read_table(warehouse, table_name, df):
    warehouse.table(table_name).replace(df)
    return warehouse.table(table_name).read()


def quoted(spark, *line_specs):
    """Create a DataFrame of raw lines for one fetch from (line_id, time, resource_name, price) tuples."""
    rows = [
        (line_id, at("2024-04-09"), time, "CLUZ", "Dr", "GEN", name, price)
        for line_id, time, name, price in line_specs
    ]
    return create_df(spark, LINE_SCHEMA, rows)


def test_compaction_scans_prices_twice(spark, warehouse, plans):
    warehouse.prices.replace(create_prices_df(spark, [{}, {}, {"resource_name": None}]))
    maintenance.compact_prices(warehouse.prices, warehouse.table("keyless"))
    assert count_scans_by_table(plans, warehouse)["prices"] == 2


@pytest.mark.parametrize("options, n_scans", [({}, 4), ({"compacted": True}, 3)])
def test_merge_corrections_shares_scans_across_steps(
    spark, warehouse, plans, options, n_scans
):
    warehouse.prices.replace(create_prices_df(spark, [{}, {"resource_name": "B"}]))
    lines_df = write_and_read_table(
        warehouse, "lines", quoted(spark, (0, "2024-04-01 00:05:00", "A", "7"))
    )
    maintenance.merge_price_corrections(
        warehouse.prices, lines_df, warehouse.table("corrections"), **options
    )
    scan_counts = count_scans_by_table(plans, warehouse)
    assert (scan_counts["lines"], scan_counts["prices"]) == (2, n_scans)
    assert collect_sorted_rows(warehouse.prices.read(), "row_id", "marginal_price") == [
        (0, 7.0),
        (1, 1000.0),
    ]


def test_extract_date_text_handles_all_timestamp_formats(spark):
    time_suffixes = [
        "",
        " 0:05",
        " 23:59",
        " 12:00:00 AM",
        " 12:00:00 PM",
        " 11:59:59 PM",
    ]
    inputs = [
        day + suffix
        for day in ("4/2/2024", "04/2/2024", "\t04/02/2024")
        for suffix in time_suffixes
    ]
    inputs += ["2024-04-02", " 2024-04-02 23:59:59 ", "2024-04-02T23:59:59.9999999"]
    dates = apply_column_function(
        spark,
        lambda text: to_date(parse_timestamp(extract_date_text(text))),
        [*inputs, "", "EOF", None],
    )
    assert dates == [parse_date("2024-04-02")] * len(inputs) + [None] * 3


def test_rows_with_missing_keys_are_quarantined_without_deduplication(spark, warehouse):
    missing_key_rows = [
        {"time_interval": None},
        {"resource_name": None},
        {"resource_name": " "},
        {"commodity_type": ""},
    ]
    prices_df = create_prices_df(spark, [{}, *missing_key_rows])
    quarantine_table = warehouse.table("keyless")
    warehouse.prices.replace(prices_df.union(prices_df))
    maintenance.compact_prices(warehouse.prices, quarantine_table)
    assert collect_sorted_rows(quarantine_table.read()) == collect_sorted_rows(
        prices_df.union(prices_df).filter("row_id > 0")
    )
    assert collect_sorted_rows(warehouse.prices.read()) == collect_sorted_rows(
        prices_df.filter("row_id = 0")
    )


def test_merge_corrections_handles_duplicate_unnormalized_and_missing_keys(
    spark, warehouse, join_strategy
):
    prices_table = warehouse.prices
    corrections_table = warehouse.table("corrections")
    unnormalized_row = {
        "time_interval": at("2024-04-02 00:05:00.5"),
        "resource_name": " A",
        "marginal_price": math.nan,
    }
    prices_df = create_prices_df(
        spark,
        [
            {},
            {"row_id": 0},
            unnormalized_row,
            {"resource_name": None},
            {"time_interval": None},
        ],
    )
    prices_table.replace(prices_df)
    lines_df = quoted(
        spark,
        *[(1, "2024-04-01 00:05:00", "A", "7")] * 2,
        (2, "4/2/2024 0:05", "A ", "7"),
        (3, "2024-04-01 00:05:00", "A", None),
        (4, "2024-04-01 00:05:00", None, "8"),
        (5, None, "A", "8"),
        (6, "", "A", "8"),
    )
    assert (
        maintenance.merge_price_corrections(
            prices_table, lines_df.limit(0), corrections_table
        ).n_written
        == 0
    )
    uppercase_columns_df = lines_df.toDF(*map(str.upper, lines_df.columns))
    assert (
        maintenance.merge_price_corrections(
            prices_table, uppercase_columns_df, corrections_table
        ).n_written
        == 3
    )
    expected_df = prices_df.withColumn(
        "marginal_price", when(col("row_id") < 3, 7.0).otherwise(1000.0)
    )
    assert collect_sorted_rows(prices_table.read()) == collect_sorted_rows(expected_df)


def test_heavily_duplicated_line_is_treated_as_hot_key(spark, warehouse, plans):
    warehouse.prices.replace(create_prices_df(spark, [{}]))
    duplicates_df = (
        spark.range(2 * HOT_KEY_ROW_THRESHOLD)
        .crossJoin(quoted(spark, (1, "2024-04-01 00:05:00", "A", "7")))
        .drop("id")
    )
    maintenance.merge_price_corrections(
        warehouse.prices, duplicates_df, warehouse.table("corrections")
    )
    assert any("WindowGroupLimit" in plan for plan in plans)
    assert collect_sorted_rows(warehouse.prices.read(), "marginal_price") == [(7.0,)]


def test_sort_and_unmatched_report_share_one_column_pruned_scan(
    spark, warehouse, books, plans, join_strategy
):
    warehouse.prices.replace(create_prices_df(spark, [{}, {"resource_name": "B"}]))
    assert run_enrich(warehouse.prices.read(), books, warehouse, RUN_TIME).preview == [
        "B"
    ]
    scan_counts = count_scans_by_table(plans, warehouse)
    assert (scan_counts["prices"], scan_counts["published"]) == (
        {"broadcast": 2, "salted": 3}[join_strategy],
        0,
    )
    assert not any("rangepartitioning(time_interval" in plan for plan in plans)


@pytest.mark.parametrize("time_type", ["timestamp_ntz", "string"])
def test_publish_sorts_edge_case_rows_and_deduplicates_unmatched_names(
    spark, warehouse, books, time_type
):
    times = [
        *map(
            at,
            [
                "1969-12-31 23:59:59",
                "2024-03-10 02:30",
                "2024-03-10 02:31",
                "9999-12-31 23:59",
            ],
        ),
        None,
    ]
    ordered_keys = [
        (time, name)
        for time in times
        for name in (None, "A", "B ", " a")
        for _ in range(2)
    ]
    prices_df = create_prices_df(
        spark,
        [
            {"row_id": 0, "time_interval": t, "resource_name": name}
            for t, name in ordered_keys[::-1]
        ],
    )
    prices_df = prices_df.withColumn(
        "time_interval", col("time_interval").cast(time_type)
    )
    assert run_enrich(prices_df, books, warehouse, RUN_TIME).preview == ["", "B"]
    assert collect_sorted_rows(
        read_published_in_order(warehouse), "position", "time_interval", "resource_name"
    ) == [
        (
            position,
            str(time) if time and time_type == "string" else time,
            (name or "").strip(),
        )
        for position, (time, name) in enumerate(ordered_keys, 1)
    ]


@pytest.mark.parametrize(
    "names, unmatched", [([], []), (["A", "B", " B", "b"], ["B", "b"])]
)
def test_unmatched_report_includes_only_names_present_in_prices(
    spark, warehouse, books, names, unmatched
):
    report = run_enrich(
        create_prices_df(spark, [{"resource_name": name} for name in names]),
        books,
        warehouse,
        RUN_TIME,
    )
    assert (report.n_rows, report.preview) == (len(names), unmatched)


@pytest.mark.parametrize("n_untimed", [400, 2400])
def test_timestamp_skew_does_not_create_oversized_partition(
    spark, monkeypatch, n_untimed
):
    monkeypatch.setattr(periods, "_FEW_ROWS", 1)
    time_col = when(
        col("row_id") >= n_untimed,
        expr("timestamp_ntz'2024-04-02' + row_id * interval 1 minute"),
    )
    base_df = (
        spark.range(4000)
        .toDF("row_id")
        .crossJoin(create_prices_df(spark, [{}]).drop("row_id"))
    )
    prices_df = base_df.withColumn("time_interval", time_col)
    sort_periods = periods.build_sort_periods(
        periods.compute_price_table_stats(prices_df)
    )
    if n_untimed > 1000:
        assert sort_periods is None
    else:
        partition_sizes = [
            n
            for _, n in collect_sorted_rows(
                sort_periods.deal(sort_periods.mark(prices_df))
                .groupBy(spark_partition_id())
                .count()
            )
        ]
        assert sum(partition_sizes) == 4000 and max(partition_sizes) <= 1000


@pytest.mark.parametrize("stopped_at", ["published", "unmatched_resources"])
def test_restart_selects_lookup_tabs_once(
    spark, warehouse, books, plans, stop_before_commit, stopped_at
):
    warehouse.prices.replace(
        create_prices_df(spark, [{}, {"resource_name": "B"}, {"resource_name": None}])
    )
    job_args = (
        create_download_log_df(spark, []),
        write_and_read_table(warehouse, "books", books),
        warehouse,
        RUN_TIME,
    )
    stop_before_commit(stopped_at)
    with pytest.raises(InterruptedError):
        daily_refresh(*job_args, run_id="today")
    plans.clear()
    report = daily_refresh(*job_args, run_id="today").publishing
    assert count_scans_by_table(plans, warehouse)["books"] == 2
    assert (report.n_lookup, report.n_rows, report.preview) == (1, 3, ["", "B"])


def test_load_lookup_ignores_blank_and_duplicate_rows(spark, warehouse, join_strategy):
    workbook_df = create_workbook_df(
        spark,
        [["Notes"]],
        [list(LOOKUP_COLUMNS), [], [None, "P"], ["a", None, *"ULFO"], ["A", "later"]],
    )
    lookup_df = load_lookup(workbook_df.union(workbook_df), warehouse)
    assert collect_sorted_rows(lookup_df, "resource_key", "plant_name", "fuel") == [
        ("A", "", "F")
    ]
    assert warehouse.table("rejected_workbooks").read().isEmpty()
