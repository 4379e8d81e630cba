"""Exact order statistics for groups that are far too large for one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    floor,
    log1p,
    shiftright,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from headroom.operators.filters import filter_without_pushdown

# A bucket's width is about 1.6 percent of the magnitude of its values.
_BUCKETS_PER_LOG_UNIT = 64


def values_at_ranks(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    get_ranks: Callable[[Column], Column],
) -> DataFrame:
    """Return each group's values at given ascending ranks, as ``group_cols``, ``n_rows``, ``slot`` and ``value_col``.

    ``get_ranks`` maps a group's size to an array of 1-based ranks, and ``slot`` is the index into that
    array. Values must be finite and group keys non-null.

    Equal values are pre-aggregated before the shuffle. A histogram with narrow buckets then locates
    the bucket containing each rank, and only those buckets are sorted, each independently.
    """
    magnitude = floor(log1p(F.abs(value_col)) * _BUCKETS_PER_LOG_UNIT)
    bucket = zeroifnull(when(col(value_col) < 0, -magnitude).otherwise(magnitude))
    value_counts = (
        df.groupBy(*group_cols, value_col)
        .agg(count("*").alias("n"))
        .withColumn("band", bucket)
    )

    def contains_rank(target: Column) -> Column:
        return (target["rank"] > col("up_to") - col("n")) & (
            target["rank"] <= col("up_to")
        )

    group_window = Window.partitionBy(*group_cols)
    targets = transform(
        get_ranks(col("n_rows")),
        lambda rank, slot: struct(rank.alias("rank"), slot.alias("slot")),
    )
    buckets = (
        value_counts.groupBy(*group_cols, "band")
        .agg(F.sum("n").alias("n"))
        .withColumns(
            {
                "up_to": F.sum("n").over(group_window.orderBy("band")),
                "n_rows": F.sum("n").over(group_window),
            }
        )
        .withColumns(
            {
                "below": col("up_to") - col("n"),
                "targets": F.filter(targets, contains_rank),
            }
        )
        .drop("n", "up_to")
    )
    target_buckets = filter_without_pushdown(buckets, ["targets"], size("targets") > 0)
    bucket_window = Window.partitionBy(*group_cols, "band").orderBy(value_col)
    return (
        value_counts.join(target_buckets.hint("shuffle_hash"), [*group_cols, "band"])
        .withColumn("up_to", col("below") + F.sum("n").over(bucket_window))
        .select(
            *group_cols,
            "n_rows",
            explode(F.filter("targets", contains_rank)["slot"]).alias("slot"),
            value_col
        )
    )


def exact_median(
    df: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return each group's median as ``output_col``, averaging the two middle values for an even count."""
    middle_values = values_at_ranks(
        df,
        group_cols,
        value_col,
        lambda n: array(shiftright(n + 1, 1), shiftright(n, 1) + 1),
    )
    return middle_values.groupBy(*group_cols).agg(avg(value_col).alias(output_col))
