"""Skew-resistant joins between a large fact table and a lookup table."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from headroom.operators.columns import named
from headroom.runtime import checkpoint_with_metric, get_shuffle_partitions

BROADCAST_SETTING = "spark.headroom.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# A hash table cannot spill, so a lookup larger than this per shuffle partition uses a sort-merge join.
_MAX_HASH_TABLE_BYTES = 64 * 1024 * 1024
# Fraction of fact rows sampled to estimate key frequencies. It affects load balancing, never results.
_SKEW_SAMPLE_FRACTION = 0.05
# Spark cannot hash a value that contains one of these types at any nesting level.
_UNHASHABLE_TYPE_PATTERN = re.compile(r"\b(map|variant)\b")


class Lookup:
    """The smaller side of a join, materialized once and measured to choose a join strategy.

    It is broadcast only if its measured size is within ``spark.headroom.maxBroadcastBytes``.
    Otherwise, or if broadcasts are disabled in the session, a salted shuffle join is used. Each task
    then builds a hash table from its lookup partition, so the facts are streamed without a sort.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        size_metric = array(count("*"), F.sum(_estimate_row_bytes(df.schema)))
        self.rows, (self.n_rows, n_bytes) = checkpoint_with_metric(df, size_metric)
        self.is_small = (n_bytes or 0) <= _get_broadcast_threshold(df.sparkSession)
        fits_in_memory = (
            n_bytes or 0
        ) <= _MAX_HASH_TABLE_BYTES * get_shuffle_partitions(df.sparkSession)
        self._strategy = "shuffle_hash" if fits_in_memory else "merge"

    def join(self, facts: DataFrame, how: str = "left") -> DataFrame:
        """Join ``facts`` to the lookup; ``how`` is ``left``, ``inner``, ``semi`` or ``anti``."""
        if self.is_small:
            return facts.join(broadcast(self.rows), self.keys, how)
        return salted_join(facts, self.rows, self.keys, how, self._strategy)


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``facts`` to a single-use ``Lookup``."""
    return Lookup(lookup, keys).join(facts, how)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    strategy: str = "merge",
) -> DataFrame:
    """Run a shuffle join, salting each hot key into buckets one eighth the size of an average partition.

    Only the lookup rows of hot keys are replicated, once per salt. A fact row's salt is derived from
    its values and input partition, so exact duplicates are distributed too and a retried task
    sends every row to the same partition. ``strategy`` is the Spark join hint.
    """
    n_buckets = 8 * get_shuffle_partitions(facts.sparkSession)
    key_hash = xxhash64(
        *[col(key).cast(facts.schema[key].dataType.simpleString()) for key in keys]
    )
    sample_counts = (
        facts.select(key_hash.alias("_hash"))
        .sample(_SKEW_SAMPLE_FRACTION, seed=0)
        .groupBy("_hash")
        .count()
    )
    key_counts, (n_rows, max_key_count) = checkpoint_with_metric(
        sample_counts, array(F.sum("count"), F.max("count"))
    )
    if not n_rows or max_key_count * n_buckets <= n_rows:
        return facts.join(lookup.hint(strategy), list(keys), how)
    # Fewer than n_buckets keys can exceed one bucket, which bounds the size of this broadcast.
    salt_counts = key_counts.select(
        "_hash", ceil(col("count") * n_buckets / n_rows).alias("_n_salts")
    )
    hot_keys = broadcast(salt_counts.filter(col("_n_salts") > 1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.withColumn("_hash", key_hash).join(hot_keys, "_hash", "left")
        return joined_df.withColumn("_salt", salt).drop("_hash", "_n_salts")

    n_salts = coalesce("_n_salts", lit(1))
    hashable_cols = [
        named(field.name)
        for field in facts.schema
        if not _UNHASHABLE_TYPE_PATTERN.search(field.dataType.simpleString())
    ]
    row_salt = pmod(xxhash64(spark_partition_id(), *hashable_cols), n_salts)
    salted_facts = add_salt(facts, when(n_salts > 1, row_salt).otherwise(0))
    replicated_lookup = add_salt(lookup, explode(sequence(lit(0), n_salts - 1)))
    return salted_facts.join(
        replicated_lookup.hint(strategy), [*keys, "_salt"], how
    ).drop("_salt")


def _estimate_row_bytes(schema: StructType) -> Column:
    """Estimate a row's size in a hash table: a slot per field, plus the string size of variable-length fields."""
    var_length_types = (
        StringType,
        BinaryType,
        VariantType,
        ArrayType,
        MapType,
        StructType,
    )
    string_cols = [
        named(field.name).cast("string")
        for field in schema
        if isinstance(field.dataType, var_length_types)
    ]
    return octet_length(concat_ws("", *string_cols)) + 16 * (len(schema) + 1)


def _get_broadcast_threshold(spark: SparkSession) -> int:
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))
