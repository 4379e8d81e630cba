"""Tests for atomic table writes, version retention and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, lit

from headroom.runtime import (
    CHECKPOINT_SETTING,
    checkpoint_with_metric,
    new_scratch_path,
    get_shared_dir,
)
from tests.support import (
    at,
    corrupt_files,
    parse_date,
    collect_sorted_rows,
    create_prices_df,
)


def test_ensure_creates_empty_table_only_if_missing(spark, warehouse):
    table = warehouse.table("numbers")
    with pytest.raises(FileNotFoundError):
        table.read()
    assert collect_sorted_rows(table.ensure("id bigint, note string").read()) == []
    table.append(spark.range(1))
    assert collect_sorted_rows(table.ensure("other int").read()) == [(0, "")]


def test_table_can_be_replaced_by_query_that_reads_it(spark, warehouse):
    table = warehouse.table("numbers")
    table.replace(spark.range(3))
    original_df = table.read()
    old_folders = table.current_folders()
    assert (
        table.replace(original_df.select((col("id") * 2).alias("double"))).n_written
        == 3
    )
    assert collect_sorted_rows(table.read(), "double") == [(0,), (2,), (4,)]
    assert collect_sorted_rows(original_df) == [(0,), (1,), (2,)]
    assert table.unused_folders() == old_folders


@pytest.mark.parametrize("write", ["append", "replace"])
def test_failed_write_is_not_visible_to_readers(
    spark, warehouse, stop_before_commit, write
):
    table = warehouse.table("numbers")
    table.replace(spark.range(1))
    with pytest.raises(Exception, match="broken row"):
        getattr(table, write)(
            spark.range(100).filter(assert_true(col("id") < 99, "broken row").isNull())
        )
    stop_before_commit("numbers")
    with pytest.raises(InterruptedError):
        getattr(table, write)(spark.range(5))
    assert collect_sorted_rows(table.read()) == [(0,)]


def test_append_with_same_tag_is_idempotent(spark, warehouse):
    table = warehouse.table("numbers")
    first_commit = table.append(spark.range(1), tag="a")
    assert table.append(spark.range(1), tag="a") == first_commit
    second_commit = table.append(spark.range(5, 6), tag="b")
    assert collect_sorted_rows(table.read()) == [(0,), (5,)]
    assert (
        collect_sorted_rows(table.read_written(second_commit))
        == collect_sorted_rows(table.read_added_since(first_commit))
        == [(5,)]
    )


def test_two_writers_cannot_commit_the_same_version(spark, warehouse):
    commit = warehouse.table("numbers").replace(spark.range(1))
    with pytest.raises(FileExistsError):
        warehouse.table("numbers").record(commit)


def test_prices_are_read_and_replaced_by_date_partition(spark, warehouse):
    times = [at("2024-04-01 23:59"), at("2024-04-02"), at("2024-04-03"), None]
    warehouse.prices.append(
        create_prices_df(spark, [{"time_interval": time} for time in times])
    )
    assert warehouse.prices.dates() == [
        parse_date("2024-04-01"),
        parse_date("2024-04-02"),
        parse_date("2024-04-03"),
    ]
    partition_df = warehouse.prices.read_dates([parse_date("2024-04-02")])
    assert collect_sorted_rows(partition_df, "row_id") == [(1,)]
    assert len(partition_df.inputFiles()) == 1
    assert (
        warehouse.prices.replace_dates(
            [parse_date("2024-04-02")], partition_df.withColumn("row_id", lit(9))
        ).n_written
        == 1
    )
    assert collect_sorted_rows(warehouse.prices.read(), "row_id") == [
        (0,),
        (2,),
        (3,),
        (9,),
    ]


def test_date_filter_prunes_partitions(spark, warehouse):
    warehouse.prices.append(
        create_prices_df(
            spark, [{}, {"time_interval": at("2024-04-02")}, {"time_interval": None}]
        )
    )
    corrupt_files(warehouse.prices.path, "*/*=2024-04-01/*.parquet")
    assert collect_sorted_rows(
        warehouse.prices.read(dated=True).filter("interval_date > '2024-04-01'"),
        "row_id",
    ) == [(1,)]


def test_expire_removes_superseded_data_and_commits_but_keeps_unmanaged_files(
    spark, warehouse
):
    prices_table = warehouse.prices
    root = Path(warehouse.prices.path)
    first_commit = prices_table.replace(create_prices_df(spark, [{}]))
    prices_table.replace(
        create_prices_df(spark, [{}, {"time_interval": at("2024-04-02")}])
    )
    prices_table.replace_dates(
        [parse_date("2024-04-01")], create_prices_df(spark, [{"marginal_price": 5.0}])
    )
    unmanaged_files = [
        root / "notes.txt",
        root / "_commits" / "notes.json",
        root / first_commit.written[0] / "_notes.txt",
    ]
    for path in unmanaged_files:
        path.write_text("mine")
    assert prices_table.read_all_files().count() == 4

    assert prices_table.expire(keep=2).left == [str(unmanaged_files[2].parents[1])]
    assert prices_table.read_all_files().count() == 3
    assert (
        len(prices_table.expire(keep=1).removed) == 2
        and not prices_table.expire(keep=1).removed
    )
    assert collect_sorted_rows(prices_table.read_all_files()) == collect_sorted_rows(
        prices_table.read()
    )
    assert collect_sorted_rows(prices_table.read(), "marginal_price") == [
        (1000.0,),
        (5.0,),
    ]
    assert [path.name for path in root.glob("_commits/0*")] == ["000000000003.json"]
    assert all(path.read_text() == "mine" for path in unmanaged_files)


def test_expire_reports_but_keeps_versions_from_previous_runs(
    spark, warehouse, start_new_run
):
    table = warehouse.table("numbers")
    table.replace(spark.range(1))
    old_folders = table.current_folders()
    start_new_run()
    table.replace(spark.range(2))
    result = table.expire(keep=1)
    assert (result.removed, result.left[1:]) == ([], old_folders)
    assert all(Path(path).exists() for path in result.left)


def test_checkpoints_and_scratch_paths_use_configured_directory(spark):
    shared_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    assert str(shared_dir) in new_scratch_path(spark, "test")
    existing_files = set(shared_dir.glob("*/rdd-*/part-*"))
    checkpointed_df, total = checkpoint_with_metric(spark.range(4), F.sum("id"))
    assert (total, checkpointed_df.count()) == (6, 4)
    assert set(shared_dir.glob("*/rdd-*/part-*")) > existing_files


def test_cluster_requires_shared_checkpoint_directory():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_dir(cluster_session)
