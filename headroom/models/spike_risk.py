"""Prediction of each resource's price spike probability 15 minutes ahead."""

import math
from dataclasses import dataclass
from datetime import datetime, time, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    get,
    greatest,
    hour,
    lead,
    least,
    lit,
    log2,
    when,
)

from headroom.functions.times import interval_literal, timestamp_literal
from headroom.market import INTERVAL, SPIKE_PRICE
from headroom.operators.series import (
    SERIES_KEY,
    partition_series_by_interval_offset,
    build_price_series,
    filter_series_rows,
)

HORIZON = timedelta(minutes=15)

# ``situation`` is a flat index into the feature grid: price band x previous interval's state x four-hour block.
_BANDS_PER_SIDE = 6
_FEATURE_GRID_SHAPE = (2 * _BANDS_PER_SIDE + 1, 3, 6)


def build_spike_examples(series_df: DataFrame) -> DataFrame:
    """Return rows that have a price one ``HORIZON`` later, with label ``spike_follows`` and feature ``situation``."""
    partitioned_df, window = partition_series_by_interval_offset(series_df)
    ts = col("time_interval")
    price = col("marginal_price")

    def is_spike_at(time_offset: timedelta, row_offset: int) -> Column:
        is_target_time = lead(ts, row_offset).over(window) == ts + interval_literal(
            time_offset
        )
        return when(is_target_time, lead(price, row_offset).over(window) >= SPIKE_PRICE)

    label = coalesce(
        *[is_spike_at(HORIZON, step + 1) for step in range(HORIZON // INTERVAL)]
    )
    prev_state = coalesce(is_spike_at(-INTERVAL, -1).cast("int"), lit(2))
    log_price_bucket = floor(4 * log2(price / SPIKE_PRICE))
    band = least(
        greatest(log_price_bucket + _BANDS_PER_SIDE, lit(0)),
        lit(_FEATURE_GRID_SHAPE[0] - 1),
    )
    grid_index = (
        (band * _FEATURE_GRID_SHAPE[1] + prev_state) * _FEATURE_GRID_SHAPE[2]
        + floor(hour(ts) / 4)
    ).cast("int")
    examples_df = partitioned_df.select(
        *SERIES_KEY, ts, label.alias("spike_follows"), grid_index.alias("situation")
    )
    return examples_df.filter(col("spike_follows").isNotNull())


@dataclass(frozen=True)
class SpikeModel:
    """Smoothed spike rates, one per cell of the feature grid."""

    rates: tuple[float, ...]

    @classmethod
    def fit(cls, examples_df: DataFrame, prior_weight: float = 20.0) -> "SpikeModel":
        """Count outcomes in one pass, then hierarchically shrink each rate towards that of its parent group."""
        counts = np.zeros((2, math.prod(_FEATURE_GRID_SHAPE)))
        outcomes_df = examples_df.groupBy("situation").agg(
            count_if("spike_follows"), count("*")
        )
        for grid_index, *outcome_counts in outcomes_df.collect():
            counts[:, grid_index] = outcome_counts
        counts = counts.reshape(2, *_FEATURE_GRID_SHAPE)
        rates = (counts[0].sum() + 0.5) / (counts[1].sum() + 1)
        for pooled_axes in ((2, 3), (3,), ()):
            n_spikes, n_examples = counts.sum(axis=pooled_axes, keepdims=True)
            rates = (n_spikes + prior_weight * rates) / (n_examples + prior_weight)
        return cls(tuple(rates.ravel().tolist()))

    def predict(self, examples_df: DataFrame) -> DataFrame:
        """Add each example's ``spike_probability`` and drop the ``situation`` column."""
        rate = get(lit(np.array(self.rates)), "situation")
        return examples_df.withColumn("spike_probability", rate).drop("situation")


def predict_spikes(stored_df: DataFrame, test_days: int = 21) -> DataFrame:
    """Score the examples from the last ``test_days`` with a model trained only on earlier prices."""
    (last_date,) = filter_series_rows(stored_df).agg(F.max("price_date")).first()
    test_start = datetime.combine(last_date or datetime.max, time()) - timedelta(
        days=test_days - 1
    )
    ts = col("time_interval")
    model = SpikeModel.fit(
        build_spike_examples(
            build_price_series(stored_df.filter(ts < timestamp_literal(test_start)))
        )
    )
    test_series_df = build_price_series(
        stored_df.filter(ts >= timestamp_literal(test_start - INTERVAL))
    )
    return model.predict(
        build_spike_examples(test_series_df).filter(ts >= timestamp_literal(test_start))
    )
