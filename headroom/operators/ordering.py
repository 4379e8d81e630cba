"""Sorting and row numbering without moving a whole table or group into a single partition."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    greatest,
    regexp_extract,
    spark_partition_id,
)

from headroom.functions.text import ColumnOrName, or_empty
from headroom.functions.times import parse_timestamp
from headroom.operators.joins import lookup_join
from headroom.operators.periods import PERIOD_COLUMN, Periods
from headroom.runtime import write_scratch_table


def _sort_with_tiebreaker(df: DataFrame, *sort_cols: ColumnOrName) -> DataFrame:
    """Sort with the input partition as the final tiebreaker, so heavily duplicated keys do not skew one task."""
    return (
        df.withColumn("_source", spark_partition_id())
        .orderBy(*sort_cols, "_source")
        .drop("_source")
    )


def sort_for_ingest(df: DataFrame, input_order: Sequence[str]) -> DataFrame:
    """Sort by time, then region, nulls last; ties keep their input order."""
    return _sort_with_tiebreaker(
        df, asc_nulls_last("time_interval"), asc_nulls_last("region_name"), *input_order
    )


def storage_order(stored_df: DataFrame) -> list[str]:
    """Return the columns that define insertion order: ``row_id`` if present, otherwise load time and price."""
    if "row_id" in stored_df.columns:
        return ["row_id"]
    return [
        name
        for name in ("ingested_at_utc", "marginal_price")
        if name in stored_df.columns
    ]


def publish_order(df: DataFrame) -> list[Column]:
    """Return the publish sort keys: time, then region, commodity and resource where present.

    String timestamps are parsed; null and unparseable ones sort last. Null strings sort as empty.
    """
    dtypes = dict(df.dtypes)
    timestamp = col("time_interval")
    if dtypes["time_interval"] == "string":
        timestamp = parse_timestamp(timestamp)
    string_cols = [
        name
        for name in ("region_name", "commodity_type", "resource_name")
        if name in dtypes
    ]
    return [timestamp.asc_nulls_last(), *map(or_empty, string_cols)]


def sort_for_publish(df: DataFrame, then_by: Sequence[ColumnOrName] = ()) -> DataFrame:
    """Sort by ``publish_order``. A table without a time column is returned unchanged."""
    if "time_interval" not in df.columns:
        return df
    return _sort_with_tiebreaker(df, *publish_order(df), *then_by)


def sort_then_enrich(
    df: DataFrame,
    sort_cols: Sequence[ColumnOrName],
    enrich: Callable[[DataFrame], DataFrame],
    periods: Periods | None = None,
) -> DataFrame:
    """Return ``enrich(df)`` sorted, sampling and shuffling only the narrow input. ``enrich`` must not shuffle.

    If ``sort_cols`` starts with the time, nulls last, pass the table's ``periods`` to skip the sampling pass.
    """
    if periods:
        partitioned_df = periods.deal(periods.mark(df)).drop(PERIOD_COLUMN)
    else:
        partitioned_df = (
            df.withColumn("_source", spark_partition_id())
            .repartitionByRange(*sort_cols, "_source")
            .drop("_source")
        )
    return enrich(partitioned_df).sortWithinPartitions(*sort_cols)


def first_n_sorted(df: DataFrame, column: str, n: int) -> DataFrame:
    """Return the ``n`` rows with the smallest values of ``column``, without a full sort."""
    return df.orderBy(column).limit(n)


def add_position(
    df: DataFrame, sort_cols: Sequence[ColumnOrName], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``position``, a 1-based row number ordered by ``sort_cols``, globally or within each group."""
    return add_position_to_sorted(df.orderBy(*group_cols, *sort_cols), group_cols)


def add_position_to_sorted(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Add ``position`` to a sorted DataFrame whose leading sort keys are ``group_cols``.

    A sort samples new range boundaries on every run, so the rows are written out once and
    numbered by their location in the files.
    """
    scan_df, _ = write_scratch_table(df, "sorted")
    return add_position_from_files(scan_df, group_cols)


def add_position_from_files(
    scan_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``position`` to a scan of the Parquet files from a single sorted write."""
    indexed_df = scan_df.select(
        "*",
        col("_metadata.file_name").alias("_file"),
        col("_metadata.row_index").alias("_index"),
    )
    return add_position_across_partitions(
        indexed_df, "_file", file_write_order("_file"), "_index", group_cols
    )


def file_write_order(file_name_col: str) -> list[Column]:
    """Return sort keys that put one directory's ``part-<task>-<id>-c<chunk>`` files in Spark's write order."""
    patterns = (r"part-(\d+)-[^/]*\z", r"[-.]c(\d+)\.[a-z0-9.]+\z")
    return [
        regexp_extract(file_name_col, pattern, 1).try_cast("long")
        for pattern in patterns
    ]


def add_position_across_partitions(
    df: DataFrame,
    partition_col: str,
    partition_order: Sequence[ColumnOrName],
    index_col: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Convert a gapless ``index_col`` within ordered partitions into a continuous ``position`` per group.

    The window processes only one summary row per partition and group.
    """
    partition_stats = df.groupBy(*group_cols, partition_col).agg(
        count("*").alias("n_rows"), F.min(index_col).alias("first")
    )
    cumulative_window = Window.partitionBy(*group_cols).orderBy(
        *partition_order, partition_col
    )
    offset = F.sum("n_rows").over(cumulative_window) - col("n_rows") - col("first") + 1
    offsets = partition_stats.select(
        *group_cols, partition_col, offset.alias("_offset")
    )
    joined_df = lookup_join(df, offsets, [*group_cols, partition_col])
    position = (col("_offset") + col(index_col)).alias("position")
    return joined_df.select("*", position).drop(partition_col, index_col, "_offset")


def add_preceding_max(
    df: DataFrame,
    value: Column,
    output_col: str,
    sort_cols: Sequence[str],
    block: Column,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, the maximum ``value`` over the preceding rows of each group.

    ``block`` must be non-decreasing in ``sort_cols``, like the date of a timestamp. The row-level window
    is partitioned by block, and the group-level window processes only one maximum per block.
    """
    frame = (Window.unboundedPreceding, -1)
    row_window = (
        Window.partitionBy(*group_cols, "_block")
        .orderBy(*sort_cols)
        .rowsBetween(*frame)
    )
    block_window = Window.partitionBy(*group_cols).orderBy("_block").rowsBetween(*frame)
    blocked_df = df.withColumn("_block", block)
    prior_block_max_df = (
        blocked_df.groupBy(*group_cols, "_block")
        .agg(F.max(value).alias("_greatest"))
        .select(
            *group_cols,
            "_block",
            F.max("_greatest").over(block_window).alias("_carried")
        )
    )
    preceding_max = greatest(F.max(value).over(row_window), col("_carried"))
    return (
        blocked_df.join(prior_block_max_df, [*group_cols, "_block"])
        .withColumn(output_col, preceding_max)
        .drop("_block", "_carried")
    )
