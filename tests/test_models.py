"""Test models using brute-force references, synthetic data with known patterns, and holdout accuracy."""

import collections
import math
import random
import statistics
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from headroom.layouts import ATTRIBUTES
from headroom.market import COMMODITY_NAMES
from headroom.models import forecast, profiles, queries, sheet_layouts, spike_risk
from headroom.models.anomalies import score_price_anomalies
from headroom.models.baseline import clipped_price_baseline
from headroom.models.price_index import mix_adjusted_price_index
from headroom.operators.series import build_price_series
from headroom.sources.dataset import load
from headroom.sources.sheets import infer_layout, load_stored_table
from tests.support import (
    assert_same_rows,
    at,
    dataset,
    create_df,
    collect_sorted_rows,
    sheets,
    create_prices_df,
)

START = at("2024-01-01")
INVALID_ROWS = [
    {"marginal_price": math.nan},
    {"marginal_price": None},
    {"time_interval": None},
]


def fuels(spark, fuel_by_resource):
    schema = ", ".join(f"{name} string" for name in ("resource_key", *ATTRIBUTES))
    return create_df(
        spark,
        schema,
        [{"resource_key": key, "fuel": fuel} for key, fuel in fuel_by_resource.items()],
    )


def assert_clipping_matches_brute_force(spark, groups, max_passes):
    expected = []
    for name, prices in groups.items():
        inliers = prices
        for _ in range(max_passes):
            if len(set(inliers)) > 1:
                mean, stddev = statistics.mean(inliers), statistics.stdev(inliers)
                inliers = [
                    price for price in inliers if abs(price - mean) <= 3 * stddev
                ]
        expected.append(
            (
                name,
                "Dispatchable",
                0,
                len(prices),
                len(inliers),
                statistics.mean(inliers),
                min(inliers),
                max(inliers),
            )
        )
    rows = [
        {"region_name": name, "marginal_price": price}
        for name, prices in groups.items()
        for price in prices
    ]
    assert_same_rows(
        collect_sorted_rows(
            clipped_price_baseline(
                create_prices_df(spark, rows + INVALID_ROWS), max_passes=max_passes
            )
        ),
        expected,
    )


def test_sigma_clipping_matches_brute_force(spark):
    rng = random.Random(1)
    groups = {
        "single": [5.0],
        "flat once clipped": [0.1] * 30 + [900.0],
        "never settles": [rng.gauss(0, 1) for _ in range(50)]
        + [10.0**power for power in range(2, 12)],
        "skewed": [round(rng.lognormvariate(7, 0.5), -1) for _ in range(400)],
    }
    assert_clipping_matches_brute_force(spark, groups, max_passes=5)


@pytest.mark.parametrize("outlier", [1e15, -1e300])
def test_extreme_outlier_does_not_mask_smaller_outliers_in_single_group(spark, outlier):
    rng = random.Random(2)
    prices = [rng.gauss(1000, 100) for _ in range(500)] + [9000.0, 30_000.0, outlier]
    assert_clipping_matches_brute_force(spark, {"only": prices}, max_passes=20)


def test_price_index_matches_least_squares_solution(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    rng, n_days, n_resources = random.Random(2), 6, 12
    day_resource_pairs = [
        (day, resource)
        for day in range(n_days - 1)
        for resource in range(n_resources - 1)
        if rng.random() < 0.6
    ]
    quotes = {
        pair: [rng.uniform(1, 5000) for _ in range(2)]
        for pair in [*day_resource_pairs, (n_days - 1, n_resources - 1)]
    }
    rows = [
        {
            "time_interval": START + timedelta(days=3 * day),
            "resource_name": name,
            "marginal_price": price,
        }
        for (day, resource), prices in quotes.items()
        for name, price in zip((f"R{resource}", f" r{resource}"), prices)
    ]
    invalid_rows = [*INVALID_ROWS, {"marginal_price": 0.0}, {"resource_name": " "}]

    y = {pair: np.log(prices).mean() for pair, prices in quotes.items()}
    identity = np.eye(n_days + n_resources)
    design_matrix = [
        identity[day] + identity[n_days + resource] for day, resource in y
    ] + list(identity[n_days:])
    coefficients = np.linalg.lstsq(
        np.array(design_matrix), np.array([*y.values(), *[0] * n_resources])
    )[0]
    expected = [("", at("2024-04-01").date(), 1, 1000.0, 1000.0)]
    for day in range(n_days):
        log_prices = [value for pair, value in y.items() if pair[0] == day]
        date = START.date() + timedelta(days=3 * day)
        expected.append(
            (
                "Dispatchable",
                date,
                len(log_prices),
                math.exp(np.mean(log_prices)),
                math.exp(coefficients[day]),
            )
        )
    assert_same_rows(
        collect_sorted_rows(
            mix_adjusted_price_index(
                create_prices_df(
                    spark, [*rows, *invalid_rows, {"commodity_type": None}]
                )
            )
        ),
        expected,
    )


def test_forecast_outperforms_last_price_and_mean_baselines(spark):
    prices_df = load(spark, dataset("sf0.01"), "stored_prices")
    daily_prices_by_series = collections.defaultdict(
        lambda: collections.defaultdict(list)
    )
    for region, commodity, time, price in collect_sorted_rows(
        prices_df, "region_name", "commodity_type", "time_interval", "marginal_price"
    ):
        if time and price is not None and math.isfinite(price):
            daily_prices_by_series[region, commodity][time.date()].append(price)
    errors = []
    for region, commodity, date, actual, predicted in collect_sorted_rows(
        forecast.forecast_daily_prices(prices_df)
    ):
        daily_prices = daily_prices_by_series[region, commodity]
        prior_medians = [
            statistics.median(daily_prices[day])
            for day in sorted(daily_prices)
            if day < date
        ]
        assert actual == pytest.approx(statistics.median(daily_prices[date]))
        errors.append(
            [
                abs(estimate - actual)
                for estimate in (
                    predicted,
                    prior_medians[-1],
                    statistics.mean(prior_medians),
                )
            ]
        )
    model_mae, *baseline_maes = np.mean(errors, axis=0)
    assert len(errors) > 200 and model_mae < min(baseline_maes)


def test_forecast_has_no_target_leakage(spark):
    def collect_forecasts(last_price):
        prices = [0.0, -4.0, 0.0, *np.linspace(100, 900, 17), last_price]
        rows = [
            {
                "time_interval": START + timedelta(days=day),
                "commodity_type": commodity,
                "marginal_price": price,
            }
            for day, price in enumerate(prices)
            for commodity in ("Dispatchable", "Contingency", "Unknown")
        ]
        return collect_sorted_rows(
            forecast.forecast_daily_prices(
                create_prices_df(spark, rows + INVALID_ROWS)
            ).drop("actual_price")
        )

    no_spike_forecasts = collect_forecasts(1.0)
    assert len(no_spike_forecasts) == 40 and all(
        math.isfinite(row[-1]) for row in no_spike_forecasts
    )
    assert_same_rows(collect_forecasts(30_000.0), no_spike_forecasts)


def test_spike_model_outperforms_training_base_rate_on_holdout_weeks(spark):
    prices_df = load(spark, dataset("sf0.01"), "stored_prices")
    series = {
        row[:3]: row[3] for row in collect_sorted_rows(build_price_series(prices_df))
    }
    future_prices = {
        key: series.get((*key[:2], key[2] + timedelta(minutes=15))) for key in series
    }
    outcomes = {
        key: price >= 5000 for key, price in future_prices.items() if price is not None
    }
    test_start_date = max(time for _, _, time in series).date() - timedelta(days=20)
    base_rate = np.mean(
        [label for key, label in outcomes.items() if key[2].date() < test_start_date]
    )

    predictions = collect_sorted_rows(spike_risk.predict_spikes(prices_df))
    assert [row[:4] for row in predictions] == [
        (*key, label)
        for key, label in outcomes.items()
        if key[2].date() >= test_start_date
    ]
    labels, probabilities = np.array([row[3:] for row in predictions]).T
    assert 0 <= probabilities.min() and probabilities.max() <= 1
    assert np.mean((labels - probabilities) ** 2) < 0.7 * np.mean(
        (labels - base_rate) ** 2
    )


def test_spike_probability_does_not_depend_on_future_prices(spark):
    def get_first_prediction(future_price):
        minutes = range(-200, 30, 5)
        rows = [
            {
                "time_interval": START + timedelta(minutes=m),
                "marginal_price": future_price if m > 0 else -1.0,
            }
            for m in minutes
        ]
        return collect_sorted_rows(
            spike_risk.predict_spikes(
                create_prices_df(spark, rows + INVALID_ROWS), test_days=1
            )
        )[0]

    no_spike_row = get_first_prediction(1.0)
    spike_row = get_first_prediction(9000.0)
    assert (no_spike_row[2:4], spike_row[2:4]) == ((START, False), (START, True))
    assert no_spike_row[4] == spike_row[4]


def test_fuel_inference_leave_one_out_accuracy(spark):
    predictions = collect_sorted_rows(
        queries.infer_missing_fuel(spark, dataset("sf0.01"))
    )
    fuel_counts = collections.Counter(fuel for _, fuel, _ in predictions if fuel)
    assert (
        all(predicted in fuel_counts for _, _, predicted in predictions)
        and len(predictions) > fuel_counts.total() > 200
    )
    assert (
        sum(fuel == predicted for _, fuel, predicted in predictions)
        > 0.8 * fuel_counts.total()
    )


@pytest.mark.parametrize("fuels_per_block", [500, 1])
def test_fuel_inference_has_no_label_leakage(spark, monkeypatch, fuels_per_block):
    monkeypatch.setattr(profiles, "_FUELS_PER_BLOCK", fuels_per_block)
    hour_by_resource = {
        "DAY1": 12,
        "DAY2": 13,
        "DAY3": 14,
        "NIGHT1": 1,
        "NIGHT2": 2,
        "UNLISTED": 3,
    }
    rows = [
        {"resource_name": name, "time_interval": START + timedelta(hours=hour)}
        for name, hour in hour_by_resource.items()
    ]
    prices_df = create_prices_df(spark, [*rows, *INVALID_ROWS, {"resource_name": None}])
    fuel_by_resource = {
        "DAY1": "Solar",
        "DAY2": "SOLAR",
        "DAY3": "mistyped",
        "NIGHT1": "Coal",
        "NIGHT2": "Coal",
    }
    predictions = collect_sorted_rows(
        profiles.infer_missing_fuel(prices_df, fuels(spark, fuel_by_resource)),
        "resource_key",
        "predicted_fuel",
    )
    assert predictions[2:] == [
        ("DAY3", "solar"),
        ("NIGHT1", "coal"),
        ("NIGHT2", "coal"),
        ("UNLISTED", "coal"),
    ]
    assert set(
        collect_sorted_rows(
            profiles.infer_missing_fuel(prices_df, fuels(spark, {"DAY1": ""})),
            "predicted_fuel",
        )
    ) == {(None,)}


def test_resource_clusters_have_low_within_cluster_variance(spark):
    prices_df = load(spark, dataset("sf0.01"), "stored_prices")
    commodities = list(COMMODITY_NAMES.values())
    counts = collections.defaultdict(lambda: np.zeros(10))
    for name, commodity, time in collect_sorted_rows(
        prices_df, "resource_name", "commodity_type", "time_interval"
    ):
        if (
            time
            and commodity in commodities
            and (key := "".join((name or "").upper().split()))
        ):
            counts[key][[commodities.index(commodity), 4 + time.hour // 4]] += 1
    keys, row_counts, clusters = map(
        np.array, zip(*collect_sorted_rows(profiles.cluster_resources(prices_df)))
    )
    assert dict(zip(keys, row_counts)) == {
        key: count[:4].sum() for key, count in counts.items()
    }

    features = np.array([counts[key] for key in keys]) / row_counts[:, None]
    assert set(clusters) == set(range(6))
    distances = np.array(
        [
            ((features - features[clusters == n].mean(axis=0)) ** 2).sum(axis=1)
            for n in range(6)
        ]
    )
    assert np.mean(distances.argmin(axis=0) == clusters) > 0.97
    assert (
        distances.min(axis=0).sum()
        < 0.55 * ((features - features.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize("n_resources", [0, 1, 3])
def test_identical_profiles_are_assigned_to_same_cluster(spark, n_resources):
    rows = [{"resource_name": f"R{n}"} for n in range(n_resources)] + [
        {"resource_name": " "},
        {"commodity_type": None},
    ]
    assert (
        collect_sorted_rows(
            profiles.cluster_resources(create_prices_df(spark, rows)), "cluster_no"
        )
        == [(0,)] * n_resources
    )


def test_anomaly_requires_deviation_from_both_history_and_peers(spark):
    rng = random.Random(3)
    base_prices = {f"PEER{n}": 1000 for n in range(20)} | {
        "ALWAYSDEAR": 9000,
        "ROGUE": 1000,
    }
    rows = [
        {
            "resource_name": name,
            "time_interval": START + timedelta(days=day),
            "marginal_price": base_price
            * rng.uniform(0.9, 1.1)
            * (8 if day == 18 or (name, day) == ("ROGUE", 12) else 1),
        }
        for name, base_price in base_prices.items()
        for day in range(20)
    ]
    prices_df = create_prices_df(
        spark,
        [*rows, *INVALID_ROWS, {"marginal_price": -1.0}, {"resource_name": "NEW"}],
    )
    scores = {
        row.resource_key: row
        for row in score_price_anomalies(
            prices_df, fuels(spark, {"ROGUE": "Coal"})
        ).collect()
    }
    anomalous_row = scores.pop("ROGUE")
    new_resource_row = scores.pop("NEW")
    assert (
        anomalous_row.price_date.day,
        anomalous_row.n_unusual_days,
        anomalous_row.fuel,
        new_resource_row.anomaly_score,
    ) == (13, 1, "Coal", None)
    assert anomalous_row.day_price == pytest.approx(
        8 * anomalous_row.peer_price, rel=0.15
    )
    assert len(scores) == 21 and anomalous_row.anomaly_score > 10 > 2 > max(
        row.anomaly_score for row in scores.values()
    )


def test_infers_column_names_for_holdout_headerless_sheets(spark):
    sheets_df = load(spark, dataset("sf0.01"), "data_sheets")
    layouts_df = infer_layout(sheets_df)
    feature_weights = sheet_layouts.fit_column_feature_weights(
        load_stored_table(sheets_df, layouts_df.filter("layout = 'headed'"))
    )
    expected_names = dict(
        collect_sorted_rows(
            layouts_df.filter("layout NOT IN ('headed', 'unknown')"),
            "sheet_id",
            "names",
        )
    )
    predictions = collect_sorted_rows(
        sheet_layouts.infer_column_names(
            sheets_df.filter(col("sheet_id").isin(*expected_names)), feature_weights
        )
    )
    assert len(predictions) > 200
    assert (
        np.mean(
            [
                expected_names[sheet_id][column_index] == name
                for sheet_id, column_index, name, _ in predictions
                if column_index < len(expected_names[sheet_id])
            ]
        )
        > 0.95
    )


def test_recovers_sheet_with_reordered_columns_and_rejects_unrelated_sheet(spark):
    header = [
        "time_interval",
        "region_name",
        "commodity_type",
        "resource_name",
        "marginal_price",
    ]
    training_row = [
        "2024-01-01 00:05:00",
        "Luzon",
        "Regulating Up",
        "01ALFA_G01",
        "1200.50",
    ]
    reordered_row = [
        "87.25",
        "02BRAVO_G07",
        None,
        "2024-03-04 10:15:00",
        "Regulating Down",
        "Luzon",
    ]
    sheets_df = sheets(
        spark,
        [header, training_row],
        [[], reordered_row, [" "]],
        [["shopping", "list"], ["eggs", "2.50"]],
    )
    recovered_df, rejected_df = sheet_layouts.rescue_unknown_sheets(sheets_df)
    ((sheet_id, missing_columns),) = collect_sorted_rows(
        rejected_df, "sheet_id", "missing_columns"
    )
    assert sheet_id == 2 and "time_interval" in missing_columns.split(",")
    assert collect_sorted_rows(recovered_df, "sheet_id", *header) == [
        (1, "2024-03-04 10:15:00", "Luzon", "Regulating Down", "02BRAVO_G07", "87.25")
    ]
