"""A daily price index adjusted for changes in the resource mix."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    date_from_unix_date,
    exp,
    log,
    struct,
    unix_date,
)

from headroom.operators.series import filter_priced_rows, with_resource_key

_SUM_COLUMNS = ("weight", "target", "n_resources", "y_total")
_EQUATION_SCHEMA = "commodity_type string, day int, other int, weight double, target double, n_resources bigint, y_total double"


def mix_adjusted_price_index(stored_df: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Compute each commodity's daily geometric mean price, with and without adjusting for resource mix.

    Log prices are fitted as a level per day plus an effect per resource, with a ridge ``penalty``
    on the effects. The effects can be eliminated exactly, which leaves one equation per day. Each task
    computes partial sums for its own resources, so only a days-by-days system has to be solved.
    """
    observations_df = (
        with_resource_key(
            filter_priced_rows(stored_df).where(col("marginal_price") > 0)
        )
        .groupBy("commodity_type", "resource_key", unix_date("price_date").alias("day"))
        .agg(avg(log("marginal_price")).alias("y"))
    )
    # A resource has at most one observation per day, so the date range bounds the list size.
    history = collect_list(struct("day", "y"))
    resources_df = observations_df.groupBy("commodity_type", "resource_key").agg(
        history["day"].alias("days"), history["y"].alias("ys")
    )
    levels_df = _solve_normal_equations(
        _build_normal_equations(resources_df.drop("resource_key"), penalty)
    )
    return levels_df.select(
        "commodity_type",
        date_from_unix_date("day").alias("price_date"),
        "n_resources",
        exp(col("y_total") / col("n_resources")).alias("plain_index"),
        exp("level").alias("adjusted_index"),
    )


def _build_normal_equations(resources_df: DataFrame, penalty: float) -> DataFrame:
    """Build sparse (``day``, ``other``, ``weight``) matrix entries, with the daily totals on the diagonal entries."""

    def compute_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for commodity, group in batch.groupby("commodity_type"):
                lengths = group["days"].map(len).to_numpy()
                days, day_indices = np.unique(
                    np.concatenate(group["days"].tolist()), return_inverse=True
                )
                coords = (np.repeat(np.arange(len(group)), lengths), day_indices)
                indicators, y = np.zeros((2, len(group), len(days)))
                indicators[coords], y[coords] = 1.0, np.concatenate(
                    group["ys"].tolist()
                )
                scaled_indicators = indicators.T / (lengths + penalty)
                weights = (
                    np.diag(indicators.sum(axis=0)) - scaled_indicators @ indicators
                )
                targets = y.sum(axis=0) - scaled_indicators @ y.sum(axis=1)
                row_indices, col_indices = np.nonzero(weights)
                on_diagonal = row_indices == col_indices
                yield pd.DataFrame(
                    {
                        "commodity_type": commodity,
                        "day": days[row_indices],
                        "other": days[col_indices],
                        "weight": weights[row_indices, col_indices],
                        "target": targets[row_indices] * on_diagonal,
                        "n_resources": np.bincount(day_indices)[row_indices]
                        * on_diagonal,
                        "y_total": y.sum(axis=0)[row_indices] * on_diagonal,
                    }
                )

    partials_df = resources_df.mapInPandas(compute_partial_sums, _EQUATION_SCHEMA)
    return partials_df.groupBy("commodity_type", "day", "other").agg(
        *[F.sum(name).alias(name) for name in _SUM_COLUMNS]
    )


def _solve_normal_equations(equations_df: DataFrame) -> DataFrame:
    """Solve each commodity's linear system in a single task, which receives one row per day."""

    def solve_levels(system_pdf: pd.DataFrame) -> pd.DataFrame:
        daily_pdf = system_pdf.sort_values("day")
        weights = np.zeros((len(daily_pdf), len(daily_pdf)))
        for row, other_days, values in zip(
            weights, daily_pdf["others"], daily_pdf["weights"]
        ):
            row[daily_pdf["day"].searchsorted(other_days)] = values
        solved_pdf = daily_pdf.assign(
            level=np.linalg.solve(weights, daily_pdf["target"].to_numpy())
        )
        return solved_pdf[["commodity_type", "day", "n_resources", "y_total", "level"]]

    terms = collect_list(struct("other", "weight"))
    matrix_rows_df = equations_df.groupBy("commodity_type", "day").agg(
        terms["other"].alias("others"),
        terms["weight"].alias("weights"),
        *[F.sum(name).alias(name) for name in ("target", "n_resources", "y_total")],
    )
    schema = "commodity_type string, day int, n_resources bigint, y_total double, level double"
    return matrix_rows_df.groupBy("commodity_type").applyInPandas(solve_levels, schema)
