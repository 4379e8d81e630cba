"""Shared training utilities: fold assignment, deterministic sampling and distributed parameter averaging."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32, expr, lit, pmod, xxhash64

from headroom.llm.batches import Batches, map_batches

_SAMPLING_BUCKETS = 1 << 40
_BLOCK_SIZE = 16


def in_fold(n_folds: int, fold: int, key: str = "doc_id") -> Column:
    """Return whether the CRC-32 of the key as a string, modulo ``n_folds``, is ``fold``. Null keys are in no fold."""
    return (crc32(col(key).cast("string")) % n_folds).eqNullSafe(fold)


def in_sample(fraction: Column | float, key: str = "doc_id") -> Column:
    """Return a predicate that deterministically samples approximately ``fraction`` of the keys."""
    return (
        pmod(xxhash64(key), lit(_SAMPLING_BUCKETS)) < lit(fraction) * _SAMPLING_BUCKETS
    )


def run_parameter_mixing_step(
    df: DataFrame,
    initial_params: np.ndarray,
    train: Callable[[np.ndarray, Batches], int],
) -> np.ndarray:
    """Run one step of iterative parameter mixing (McDonald, Hall and Mann, 2010).

    In each task, ``train`` updates a copy of ``initial_params`` in place and returns its example
    count. Spark averages the copies weighted by those counts, so only one model is collected
    regardless of the number of tasks. Returns ``initial_params`` if there are no examples.
    """
    broadcast_params = df.sparkSession.sparkContext.broadcast(initial_params)

    def train_partition(batches: Batches) -> Batches:
        params = broadcast_params.value.copy()
        if n_examples := train(params, batches):
            padded = np.pad(params.astype(np.float32), (0, -len(params) % _BLOCK_SIZE))
            offsets = np.arange(0, len(padded) + 1, _BLOCK_SIZE, dtype=np.int32)
            blocks = pa.ListArray.from_arrays(offsets, padded)
            weights = np.full(len(blocks), float(n_examples))
            yield pa.record_batch(
                [offsets[:-1], weights, blocks], ["offset", "weight", "values"]
            )

    weighted_means = ", ".join(
        f"float(sum(values[{index}] * weight) / sum(weight))"
        for index in range(_BLOCK_SIZE)
    )
    replicas = map_batches(
        df, train_partition, "offset int, weight double, values array<float>"
    )
    blocks = (
        replicas.groupBy("offset")
        .agg(expr(f"array({weighted_means})").alias("values"))
        .toArrow()
        .sort_by("offset")
    )
    broadcast_params.unpersist()
    if not len(blocks):
        return initial_params
    return (
        blocks["values"]
        .combine_chunks()
        .flatten()
        .to_numpy()[: len(initial_params)]
        .astype(initial_params.dtype)
    )
