"""Tests for the optimizations that limit task memory and shuffle size as tables grow."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from headroom.cli import find_query
from headroom.layouts import ATTRIBUTES, RAW_COLUMNS
from headroom.operators import periods
from headroom.operators.enrichment import build_label_lookup
from headroom.operators.frequent_keys import HOT_KEY_ROW_THRESHOLD
from headroom.operators.joins import BROADCAST_SETTING
from headroom.plans import maintenance
from headroom.plans.publish import build_published_table, read_published_in_order
from headroom.plans.revisions import build_price_versions
from headroom.runtime import SMALL_TASK_SETTINGS, SPLIT_SETTING
from headroom.sources.dataset import load
from headroom.sources.downloads import read_daily_csv
from headroom.sources.tables import DatePartitionedTable, Table
from tests.support import (
    at,
    build_csv_body,
    create_download_log_df,
    create_df,
    parse_date,
    get_query_plan,
    collect_sorted_rows,
    create_prices_df,
)


def n_shuffles(plan):
    return len(re.findall("- Exchange ", plan))


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the query plan of the latest write to each table, keyed by table name."""
    plans = {}
    for table_cls in (Table, DatePartitionedTable):

        def capture_plan_and_save(table, df, folder, original_save=table_cls._save):
            plans[table.path.rpartition("/")[2]] = get_query_plan(df)
            original_save(table, df, folder)

        monkeypatch.setattr(table_cls, "_save", capture_plan_and_save)
    return plans


def test_unpriced_resources_do_not_add_shuffle_to_publish(spark, configure):
    configure(BROADCAST_SETTING, "500")
    schema = ", ".join(f"{name} string" for name in ("resource_key", *ATTRIBUTES))
    labels = build_label_lookup(
        create_df(spark, schema, [f"{key}PULFO" for key in "ACDEFGHIJK"])
    )
    published_df = build_published_table(
        create_prices_df(spark, [{"resource_name": " a"}, {"resource_name": "B"}]),
        labels,
    )
    assert not labels.is_small and n_shuffles(get_query_plan(published_df)) == 1
    assert collect_sorted_rows(published_df, "resource_name", "fuel") == [
        ("B", ""),
        ("a", "F"),
    ]


def test_rows_grouped_by_date_are_rewritten_without_shuffle(
    spark, warehouse, written_plans
):
    prices_table = warehouse.prices
    dates = [parse_date("2024-04-01")]
    prices_table.replace(create_prices_df(spark, [{}, {}]))
    prices_table.replace_dates(
        dates,
        prices_table.read_dates(dates).withColumn("marginal_price", lit(5.0)),
        grouped=True,
    )
    assert n_shuffles(written_plans["prices"]) == 0
    assert collect_sorted_rows(
        prices_table.read_dates(dates), "row_id", "marginal_price"
    ) == [(0, 5.0), (1, 5.0)]


def create_skewed_prices_df(spark):
    """Create skewed stored prices: rows 0 to 2 belong to resource B and the rest to hot key A."""
    ids_df = spark.range(2 * HOT_KEY_ROW_THRESHOLD).toDF("row_id")
    prices_df = ids_df.crossJoin(create_prices_df(spark, [{}]).drop("row_id"))
    return prices_df.withColumn(
        "resource_name", when(col("row_id") < 3, "B").otherwise("A")
    )


def to_quotes_df(prices_df, price_col):
    """Convert price rows to quotes with `valid_from` timestamps one second apart."""
    valid_from = expr("timestamp_ntz'2024-04-02' + row_id * interval 1 second")
    return prices_df.withColumns(
        {
            "line_id": col("row_id"),
            "valid_from": valid_from,
            "marginal_price": price_col.cast("double"),
        }
    )


def test_versioning_unskewed_keys_uses_one_shuffle_and_one_sort(spark):
    versions_df = build_price_versions(
        to_quotes_df(create_prices_df(spark, [{}] * 4), floor(col("row_id") / 2))
    )
    assert (
        n_shuffles(get_query_plan(versions_df)),
        get_query_plan(versions_df).count("Sort "),
    ) == (1, 1)
    assert collect_sorted_rows(versions_df, "version_no", "line_id", "valid_to") == [
        (1, 0, at("2024-04-02 00:00:02")),
        (2, 2, None),
    ]


def test_versioning_partitions_hot_key_by_day(spark):
    versions_df = build_price_versions(
        to_quotes_df(create_skewed_prices_df(spark), col("row_id").isin(2, 86_400))
    )
    assert "carries_over" in get_query_plan(versions_df)
    assert collect_sorted_rows(
        versions_df, "resource_name", "version_no", "line_id"
    ) == [("A", 1, 3), ("A", 2, 86_400), ("A", 3, 86_401), ("B", 1, 0), ("B", 2, 2)]


@pytest.mark.parametrize(
    "name", ["align_to_schema", "enrich_prices", "filter_any_blank"]
)
def test_large_lookup_uses_shuffled_hash_join_without_sort(
    spark, configure, odd_dataset, name
):
    configure(BROADCAST_SETTING, "0")
    plan = get_query_plan(find_query(name)(spark, odd_dataset))
    assert "ShuffledHashJoin" in plan and "Sort" not in plan


def test_records_are_split_once_and_null_tokens_resolved_in_codegen(spark):
    records_df = read_daily_csv(
        create_download_log_df(spark, [("2024-04-01", build_csv_body("t,N/A,Dr,,A,1"))])
    )
    (split_node,) = [
        line
        for line in get_query_plan(records_df).splitlines()
        if "split(record#" in line
    ]
    assert split_node.count("split(record#") == 1 and "N/A" not in split_node
    assert collect_sorted_rows(
        records_df, "region_name", "resource_type", "resource_name"
    ) == [(None, None, "A")]


def create_raw_lines_df(spark, *quotes):
    """Create one raw line per (resource name, price) pair, all from the same fetch."""
    schema = ", ".join(
        [
            "line_id long, fetched_at timestamp_ntz",
            *(f"{name} string" for name in RAW_COLUMNS),
        ]
    )
    common_values = (at("2024-04-02"), "2024-04-01 00:05:00", "CLUZ", "Dr", "GEN")
    return create_df(
        spark,
        schema,
        [(line_id, *common_values, *quote) for line_id, quote in enumerate(quotes)],
    )


def test_corrections_use_one_shuffle_and_do_not_shuffle_unchanged_rows(
    spark, warehouse, written_plans
):
    prices_table = warehouse.prices
    corrections_table = warehouse.table("corrections")
    prices_table.replace(create_prices_df(spark, [{}, {"resource_name": "B"}]))
    maintenance.merge_price_corrections(
        prices_table,
        create_raw_lines_df(spark, ("A", "6"), ("A", "7"), ("C", "8")),
        corrections_table,
    )
    unchanged_rows_plan = written_plans["prices"].partition("FileScan")[0]
    assert (
        n_shuffles(written_plans["corrections"]),
        n_shuffles(unchanged_rows_plan),
    ) == (1, 0)
    assert collect_sorted_rows(prices_table.read(), "row_id", "marginal_price") == [
        (0, 7.0),
        (1, 1000.0),
    ]
    assert collect_sorted_rows(
        corrections_table.read(), "row_id", "old_price", "new_price", "line_id"
    ) == [(0, 1000.0, 7.0, 1)]


def test_corrections_update_every_row_of_hot_key(
    spark, warehouse, written_plans, join_strategy
):
    prices_table = warehouse.prices
    corrections_table = warehouse.table("corrections")
    prices_table.replace(create_skewed_prices_df(spark))
    maintenance.merge_price_corrections(
        prices_table,
        create_raw_lines_df(spark, ("A", "6"), ("A", "7"), ("B", "8")),
        corrections_table,
    )
    assert "Join" in written_plans["corrections"]
    assert collect_sorted_rows(
        prices_table.read().groupBy("marginal_price").count()
    ) == [(8.0, 3), (7.0, 2 * HOT_KEY_ROW_THRESHOLD - 3)]


def test_compaction_does_not_sort_before_shuffle(spark, warehouse, written_plans):
    table = warehouse.table("copy")
    table.replace(create_prices_df(spark, [{}, {}]))
    maintenance.compact_prices(table, warehouse.table("keyless"))
    assert "Sort " not in written_plans["copy"].rpartition("- Exchange ")[2]
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        create_prices_df(spark, [{}])
    )


def test_compaction_deduplicates_hot_key_separately(spark, warehouse, written_plans):
    warehouse.prices.replace(create_skewed_prices_df(spark))
    maintenance.compact_prices(warehouse.prices, warehouse.table("keyless"))
    assert "Union" in written_plans["prices"]
    assert collect_sorted_rows(warehouse.prices.read(), "row_id", "resource_name") == [
        (0, "B"),
        (3, "A"),
    ]


def test_raw_lines_are_read_in_small_splits_without_changing_session_config(
    spark, tmp_path, configure
):
    configure("spark.sql.files.minPartitionNum", "1")
    spark.range(0, 3_000_000, 1, 4).select(xxhash64("id").alias("n")).write.parquet(
        f"{tmp_path}/price_lines.parquet"
    )
    lines_df = load(spark, str(tmp_path), "price_lines")
    assert collect_sorted_rows(lines_df.groupBy(spark_partition_id()).count()) == [
        (0, 1_500_000),
        (1, 1_500_000),
    ]
    assert (
        lines_df.sparkSession is spark and spark.conf.get(SPLIT_SETTING, None) is None
    )


def test_writes_use_small_task_settings_unless_overridden(
    spark, warehouse, configure, monkeypatch
):
    def get_settings():
        return {key: spark.conf.get(key, None) for key in SMALL_TASK_SETTINGS}

    configure(SPLIT_SETTING, "1g")
    initial_settings = get_settings()
    write_settings = []
    original_save = DatePartitionedTable._save
    monkeypatch.setattr(
        DatePartitionedTable,
        "_save",
        lambda *args: (write_settings.append(get_settings()), original_save(*args)),
    )
    warehouse.prices.replace(create_prices_df(spark, [{}]))
    assert (
        write_settings == [SMALL_TASK_SETTINGS | {SPLIT_SETTING: "1g"}]
        and get_settings() == initial_settings
    )


def test_dashboard_enrichment_does_not_sort(
    spark, configure, odd_dataset, written_plans
):
    configure(BROADCAST_SETTING, "0")
    find_query("dashboard_extract")(spark, odd_dataset)
    assert (
        "ShuffledHashJoin" in written_plans["dashboard"]
        and "Sort" not in written_plans["dashboard"]
    )


def create_fuel_labels_df(spark, **fuels):
    schema = ", ".join(f"{name} string" for name in ("resource_key", *ATTRIBUTES))
    return build_label_lookup(
        create_df(
            spark,
            schema,
            [{"resource_key": key, "fuel": fuel} for key, fuel in fuels.items()],
        )
    )


@pytest.mark.parametrize("all_keys, expected_shuffles", [("false", 1), ("true", 2)])
def test_large_lookup_join_and_sort_share_shuffle_unless_all_cluster_keys_required(
    spark, warehouse, configure, all_keys, expected_shuffles
):
    configure(BROADCAST_SETTING, "0")
    configure("spark.sql.requireAllClusterKeysForDistribution", all_keys)
    times = [
        "1969-12-31 23:59:59.5",
        "2024-03-10 02:30",
        "2024-03-10 02:30:00.5",
        "2024-03-10 03:00",
        "9999-12-31",
    ]
    expected_fuels = {None: "", "A": "Coal", "B ": "Wind", "C": "", " a": "Coal"}
    expected_order = [
        (time, name)
        for time in [*map(at, times), None]
        for name in expected_fuels
        for _ in range(2)
    ]
    prices_df = create_prices_df(
        spark,
        [
            {"time_interval": time, "resource_name": name}
            for time, name in reversed(expected_order)
        ],
    )
    published_df = build_published_table(
        prices_df, create_fuel_labels_df(spark, A="Coal", B="Wind", D="Hydro")
    )
    assert (
        n_shuffles(get_query_plan(published_df).partition("Scan")[0])
        == expected_shuffles
    )
    warehouse.published.replace(published_df)
    assert collect_sorted_rows(
        read_published_in_order(warehouse),
        "position",
        "time_interval",
        "resource_name",
        "fuel",
    ) == [
        (position, time, (name or "").strip(), expected_fuels[name])
        for position, (time, name) in enumerate(expected_order, 1)
    ]


def test_publish_splits_longer_history_into_more_equal_sized_partitions(
    spark, configure, monkeypatch
):
    configure(BROADCAST_SETTING, "0")
    monkeypatch.setattr(periods, "PERIOD_ROWS", 2)
    n_partitions = 3 * spark.sparkContext.defaultParallelism
    hourly_timestamp = expr("timestamp_ntz'2024-04-02' + row_id * interval 1 hour")
    prices_df = create_prices_df(spark, [{}] * 2 * n_partitions).withColumn(
        "time_interval", hourly_timestamp
    )
    published_df = build_published_table(
        prices_df, create_fuel_labels_df(spark, A="Coal")
    )
    assert collect_sorted_rows(
        published_df.groupBy(spark_partition_id(), "fuel").count()
    ) == [(partition_id, "Coal", 2) for partition_id in range(n_partitions)]


def test_publish_falls_back_to_global_sort_for_skewed_interval(
    spark, configure, monkeypatch
):
    configure(BROADCAST_SETTING, "0")
    monkeypatch.setattr(periods, "PERIOD_ROWS", 2)
    published_df = build_published_table(
        create_prices_df(spark, [{"resource_name": name} for name in "CAB"]),
        create_fuel_labels_df(spark, A="Coal"),
    )
    assert "rangepartitioning" in get_query_plan(published_df)
    assert published_df.select("resource_name", "fuel").collect() == [
        ("A", "Coal"),
        ("B", ""),
        ("C", ""),
    ]


def test_parquet_min_max_stats_cover_timestamps_and_numbers_but_not_strings(
    spark, warehouse
):
    warehouse.prices.replace(
        create_prices_df(spark, [{}, {"resource_name": "B"}, {"resource_name": None}])
    )
    warehouse.published.replace(
        build_published_table(
            warehouse.prices.read(), create_fuel_labels_df(spark, A="Coal")
        )
    )
    for table in (warehouse.prices, warehouse.published):
        parquet_file = max(Path(table.path).rglob("*.parquet"))
        columns = pq.read_metadata(parquet_file).row_group(0).to_dict()["columns"]
        min_max_columns = {
            column["path_in_schema"]
            for column in columns
            if column["is_stats_set"] and column["statistics"]["has_min_max"]
        }
        assert min_max_columns - {"row_id"} == {"time_interval", "marginal_price"}
        assert collect_sorted_rows(
            table.read().filter("resource_name = 'B'"), "resource_name"
        ) == [("B",)]
    assert collect_sorted_rows(
        warehouse.prices.read().filter("resource_name is null"), "row_id"
    ) == [(2,)]
    assert collect_sorted_rows(
        warehouse.prices.read().filter("resource_name is not null"), "row_id"
    ) == [(0,), (1,)]
