"""Tests for sketches and for reports on a dense multi-day time series, checked against brute-force results."""

import bisect
import collections
import itertools
import math
import random
from datetime import timedelta

import pytest

from headroom.analytics import sketches
from headroom.analytics.smoothing import smoothed_prices
from headroom.analytics.spikes import price_spikes, spike_episodes
from headroom.operators.series import build_price_series
from headroom.quality.freshness import interval_gaps
from tests.support import (
    assert_same_rows,
    at,
    parse_date,
    collect_sorted_rows,
    create_prices_df,
)

START = at("2024-03-08 22:00")
INVALID_ROWS = [{"marginal_price": price} for price in (None, math.nan, math.inf)]


def create_price_series_df(spark, points):
    rows = [{"time_interval": time, "marginal_price": price} for time, price in points]
    return build_price_series(
        create_prices_df(
            spark,
            [
                *rows,
                *INVALID_ROWS,
                {**rows[0], "resource_name": "A ", "marginal_price": -1.0},
            ],
        )
    )


@pytest.mark.parametrize("alpha", [0.1, 0.001, 0.99])
def test_smoothing_matches_ewma_across_dense_days_and_long_gaps(spark, alpha):
    rng = random.Random(1)
    steps = [1] * 9000 + [86_400 * 40] + [30_000] * 30 + [2] * 4000
    times = [
        START + timedelta(seconds=elapsed) for elapsed in itertools.accumulate(steps)
    ]
    prices = [rng.choice([0.0, -50.0, 30_000.0, rng.uniform(600, 4500)]) for _ in times]
    expected = itertools.accumulate(
        prices, lambda acc, price: alpha * price + (1 - alpha) * acc
    )
    smoothed_df = smoothed_prices(
        create_price_series_df(spark, zip(times, prices)), alpha
    )
    assert_same_rows(
        collect_sorted_rows(smoothed_df, "time_interval", "smoothed_price"),
        list(zip(times, expected)),
    )


def test_spike_lookback_is_exactly_one_day_and_excludes_non_positive_prices(spark):
    history = [
        (START + timedelta(hours=hours), price)
        for hours, price in enumerate([100.0] * 6 + [0.0, -5.0])
    ]
    before_window = (START - timedelta(microseconds=1), 1e300)
    at_limit = (START + timedelta(days=1), 301.0)
    past_limit = (START + timedelta(days=1, hours=1, seconds=1), 9999.0)
    spikes_df = price_spikes(
        create_price_series_df(spark, [before_window, *history, at_limit, past_limit])
    )
    assert collect_sorted_rows(spikes_df) == [
        ("A", "Dispatchable", *at_limit, 6, 100.0, 3.01)
    ]


def test_spike_episode_spans_multiple_days(spark):
    times = [START + timedelta(minutes=5 * n) for n in range(1000)]
    prices = [
        4999.0 if n == 900 else 9000.0 if n in (400, 800) else 5000.0
        for n in range(1000)
    ]
    episodes_df = spike_episodes(create_price_series_df(spark, zip(times, prices)))
    assert collect_sorted_rows(
        episodes_df, "started_at", "ended_at", "n_intervals", "peak_at"
    ) == [
        (times[0], times[899], 900, times[400]),
        (times[901], times[999], 99, times[901]),
    ]


def test_detects_gaps_across_midnight(spark):
    times = [
        at("2024-01-01 23:00"),
        at("2024-01-02"),
        at("2024-01-02 00:09:59"),
        at("2024-01-02 01:10"),
    ]
    gaps_df = interval_gaps(
        create_price_series_df(spark, [(time, 1.0) for time in times])
    )
    assert collect_sorted_rows(gaps_df, "gap_after", "resumed_at", "n_missing") == [
        (times[0], times[1], 11)
    ]


def test_approx_quantiles_are_observed_prices_within_rank_error(spark):
    rng = random.Random(2)
    prices = sorted(round(rng.lognormvariate(7, 1)) * 1.0 for _ in range(40_000))
    rows = (
        [{"marginal_price": price} for price in prices]
        + INVALID_ROWS
        + [{"region_name": None}, {"time_interval": None}]
    )
    small_group, large_group = collect_sorted_rows(
        sketches.approx_price_quantiles(create_prices_df(spark, rows).repartition(5))
    )
    assert small_group == (
        parse_date("2024-04-01"),
        "",
        "Dispatchable",
        1,
        1000.0,
        1000.0,
        1000.0,
    )
    assert large_group[3] == len(prices)
    for quantile, estimate in zip((0.5, 0.95, 0.99), large_group[4:]):
        min_rank = bisect.bisect_left(prices, estimate) + 1
        max_rank = bisect.bisect_right(prices, estimate)
        assert (
            min_rank <= max_rank
            and min_rank - 21 <= quantile * len(prices) <= max_rank + 21
        )


def test_approx_active_resources_estimates_daily_and_trailing_30_day_counts(spark):
    ids_by_day = {
        0: range(3000),
        1: range(2000, 6000),
        29: range(1),
        30: range(5990, 6010),
    }
    rows = [
        {
            "time_interval": START + timedelta(days=day),
            "resource_name": name_variant,
            "marginal_price": None,
        }
        for day, ids in ids_by_day.items()
        for resource_id in ids
        for name_variant in (f"R{resource_id}", f" r {resource_id}", None, " ")
    ]
    estimates = collect_sorted_rows(
        sketches.approx_active_resources(create_prices_df(spark, rows))
    )
    for day, (_, _, n_daily, n_trailing) in zip(ids_by_day, estimates, strict=True):
        trailing_ids = set().union(
            *(ids for other_day, ids in ids_by_day.items() if 0 <= day - other_day < 30)
        )
        assert n_daily == pytest.approx(len(ids_by_day[day]), rel=0.03)
        assert n_trailing == pytest.approx(len(trailing_ids), rel=0.03)


@pytest.mark.parametrize("fan_in", [1, 1000])
def test_approx_frequent_prices_finds_heavy_hitters_in_high_cardinality_data(
    spark, fan_in
):
    prices = (
        [n + 0.5 for n in range(60_000)]
        + [0.0, -0.0] * 63
        + [30_000.0] * 900
        + [7.0] * 55
    )
    random.Random(3).shuffle(prices)
    rows = [
        {"marginal_price": price, "time_interval": None} for price in prices
    ] + INVALID_ROWS
    actual = collect_sorted_rows(
        sketches.approx_frequent_prices(
            create_prices_df(spark, rows).repartition(2), fan_in=fan_in
        )
    )
    assert sorted(price for _, price, _, _ in actual) == [0.0, 30_000.0]
    counts = collections.Counter(prices)
    assert all(
        total == len(prices) and abs(estimate - counts[price]) <= total / 2000
        for _, price, estimate, total in actual
    )
