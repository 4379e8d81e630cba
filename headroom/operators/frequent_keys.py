"""Skew handling that applies a cheap transform to most keys and a skew-safe one to the few hot keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    col,
    explode_outer,
    getbit,
    lit,
    monotonically_increasing_id,
    pmod,
    rand,
    shiftright,
    when,
    xxhash64,
)

from headroom.functions.times import hour_start
from headroom.operators.columns import named
from headroom.operators.joins import Lookup

Transform = Callable[[DataFrame], DataFrame]

# Approximate row count above which one hour of a series is split across multiple tasks.
HOT_KEY_ROW_THRESHOLD = 100_000
# Fraction of rows sampled to detect hot keys. It affects load balancing, never results.
_SAMPLE_FRACTION = 0.001
# Maximum number of 64-bit words in the bitmap, which keeps it within the default broadcast threshold.
_BITMAP_WORDS = 1 << 20
_SERIES_HOUR_KEY = ("resource_name", "commodity_type", "_hour")


def transform_by_key_frequency(
    df: DataFrame,
    keys: Sequence[str],
    counted: DataFrame,
    limit: float,
    rare: Transform,
    frequent: Transform,
) -> DataFrame:
    """Apply ``frequent`` to rows whose key occurs more than ``limit`` times in ``counted``, and ``rare`` to the rest.

    Only key hashes are shuffled, to build a bitmap of the hot keys. ``frequent`` must be correct for any key: it
    also receives keys that collide in the bitmap, and all rows if the session does not allow broadcasting it.
    """
    key_hash = xxhash64(
        *[col(key).cast(counted.schema[key].dataType.simpleString()) for key in keys]
    )
    word_index = pmod(shiftright("_hash", 6), lit(_BITMAP_WORDS))
    bit_index = pmod("_hash", lit(64)).cast("int")
    hot_hashes = (
        counted.groupBy(key_hash.alias("_hash")).count().filter(col("count") > limit)
    )
    bits = bit_or(call_function("shiftleft", lit(1).cast("long"), bit_index)).alias(
        "_bits"
    )
    bitmap = Lookup(hot_hashes.groupBy(word_index.alias("_word")).agg(bits), ["_word"])
    if not bitmap.n_rows:
        return rare(df)
    if not bitmap.is_small:
        return frequent(df)
    joined_df = bitmap.join(
        df.withColumn("_hash", key_hash).withColumn("_word", word_index)
    )
    is_hot = getbit("_bits", bit_index).eqNullSafe(1)
    rare_df, frequent_df = (
        joined_df.filter(condition).drop("_hash", "_word", "_bits")
        for condition in (~is_hot, is_hot)
    )
    return rare(rare_df).unionByName(frequent(frequent_df))


def sample_rows(df: DataFrame, also: Column | None = None) -> DataFrame:
    """Sample rows for hot key detection in ``transform_per_price_key``, plus all rows matching ``also``, in one pass."""
    return (
        df.sample(_SAMPLE_FRACTION, seed=0)
        if also is None
        else df.filter(_is_sampled() | also)
    )


def sample_with_distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Sample like ``sample_rows``, adding in the same pass an otherwise null row per distinct ``column`` value."""
    # Every row is emitted once with a null id. Sampled rows are also emitted with a unique id to preserve duplicates.
    ids = when(_is_sampled(), array(lit(None), monotonically_increasing_id()))
    exploded_df = df.withColumn("_id", ids).withColumn("_id", explode_outer("_id"))
    masked_cols = {
        name: when(col("_id").isNotNull(), named(name))
        for name in df.columns
        if name != column
    }
    return exploded_df.withColumns(masked_cols).distinct().drop("_id")


def _is_sampled() -> Column:
    return rand(seed=0) < _SAMPLE_FRACTION


def transform_per_price_key(
    df: DataFrame,
    window_transform: Callable[[DataFrame, list[str]], DataFrame],
    hot_key_transform: Transform,
    sample_df: DataFrame | None = None,
) -> DataFrame:
    """Process all rows of each price key with one of two equivalent transforms.

    ``window_transform(df, keys)`` may use windows over ``keys`` without another shuffle. Its input is partitioned
    by series and hour, since adjacent rows compress far better together. Hours too large for one task go to
    ``hot_key_transform``. If ``df`` is expensive to compute, pass a ``sample_df`` built from ``sample_rows`` inputs.
    """
    hour_col = {"_hour": hour_start("time_interval")}
    return transform_by_key_frequency(
        df.withColumns(hour_col),
        _SERIES_HOUR_KEY,
        counted=(sample_rows(df) if sample_df is None else sample_df).withColumns(
            hour_col
        ),
        limit=HOT_KEY_ROW_THRESHOLD * _SAMPLE_FRACTION,
        rare=lambda rare_df: window_transform(
            rare_df.repartition(*_SERIES_HOUR_KEY), [*_SERIES_HOUR_KEY, "time_interval"]
        ).drop("_hour"),
        frequent=lambda frequent_df: hot_key_transform(frequent_df.drop("_hour")),
    )
