"""Deterministic deduplication and top-N selection per key."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, shiftright, unix_micros
from pyspark.sql.types import NumericType

from headroom.functions.text import ColumnOrName
from headroom.functions.times import epoch_micros

# Order-preserving integer conversion for each supported data type.
_ORDINAL_CONVERTERS = {
    "int": col,
    "bigint": col,
    "timestamp": unix_micros,
    "timestamp_ntz": epoch_micros,
}
# Number of bits that fit in a 38-digit decimal.
_RANK_BITS = 126


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, sorted by ``order_by`` and numbered from 1 in ``rank_col``.

    Spark also applies the limit in every map task (a partial ``WindowGroupLimit``), so each task
    shuffles at most ``n`` rows per key, regardless of skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep the first row per key by ``order_by``, unlike ``dropDuplicates``, which keeps an arbitrary row."""
    return top_n_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def get_latest_candidates(
    df: DataFrame, keys: Sequence[str], recency_cols: Sequence[str]
) -> DataFrame:
    """Return a few candidate rows per key, always including the latest by ``recency_cols`` (nulls rank lowest).

    ``first_per_key`` sorts all rows in a task, as does aggregating structs or strings. Aggregating only numbers and
    timestamps allows a hash aggregate, which holds one row per group. Rows in a group share their string values and the
    high bits of ``recency_cols``, so packing the low bits into one number ranks them exactly and keeps rows intact.
    """
    dtypes = dict(df.dtypes)
    n_bits = _RANK_BITS // max(len(recency_cols), 2)
    ordinal_cols = [
        name for name in recency_cols if dtypes[name] in _ORDINAL_CONVERTERS
    ]
    ordinals = {
        f"_{name}": _ORDINAL_CONVERTERS[dtypes[name]](name).cast("long")
        for name in ordinal_cols
    }
    rank = lit(0).cast("decimal(38,0)")
    for name in ordinals:
        rank = rank * Decimal(2**n_bits) + coalesce(
            col(name).bitwiseAND(2**n_bits - 1), lit(0)
        )
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    agg_cols = [
        *ordinal_cols,
        *(name for name in numeric_cols if name not in (*keys, *recency_cols)),
    ]
    group_cols = [
        *(name for name in df.columns if name not in agg_cols),
        *(shiftright(n, n_bits) for n in ordinals),
    ]
    grouped = df.withColumns(ordinals).withColumn("_rank", rank).groupBy(*group_cols)
    return grouped.agg(
        *[max_by(name, "_rank").alias(name) for name in agg_cols]
    ).select(*df.columns)
