"""Exponential smoothing of whole series, computed in parallel."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    floor,
    lag,
    lit,
    min_by,
    row_number,
    to_date,
    unix_date,
    when,
    zeroifnull,
)

from headroom.operators.series import SERIES_KEY

_MIN_WEIGHT = 1e-150


def smoothed_prices(series: DataFrame, alpha: float = 0.1) -> DataFrame:
    """Add ``smoothed_price``: ``alpha`` of each price plus the rest of the smoothed price before it.

    The recurrence is linear. Each day is smoothed from zero on its own, one summary per day gives
    the level at which the day really opened, and that level is added back as it decays.
    """
    if not 0 < alpha < 1:
        raise ValueError(f"alpha must lie strictly between 0 and 1, not {alpha}")
    decay = 1 - alpha
    price = col("marginal_price")
    day = [*SERIES_KEY, "day"]
    # A day that cannot be null gets no inferred filter, so both sides of the join share one shuffle.
    rows = series.withColumn("day", zeroifnull(unix_date(to_date("time_interval"))))
    in_day = Window.partitionBy(*day)

    days = (
        rows.withColumn(
            "age", row_number().over(in_day.orderBy(desc("time_interval"))) - 1
        )
        .groupBy(*day)
        .agg(
            count("*").alias("n"),
            min_by(price, "time_interval").alias("first_price"),
            F.sum(alpha * price * F.pow(lit(decay), "age")).alias("gain"),
        )
    )
    calendar = Window.partitionBy(*SERIES_KEY).orderBy("day")
    is_first_day = col("step") == col("n")
    seed = when(is_first_day, col("first_price") * F.pow(lit(decay), "n")).otherwise(
        0.0
    )
    closings = _add_decayed_sum(
        days.withColumn("step", F.sum("n").over(calendar)),
        SERIES_KEY,
        col("gain") + seed,
        decay,
    )
    opening = coalesce(lag("level").over(calendar), "first_price")
    openings = closings.select(
        *day, opening.alias("opening"), is_first_day.alias("is_first_day")
    )

    steps = rows.withColumn("step", row_number().over(in_day.orderBy("time_interval")))
    level = col("level") + col("opening") * F.pow(lit(decay), "step")
    smoothed = when(col("is_first_day") & (col("step") == 1), price).otherwise(level)
    levels = _add_decayed_sum(steps, day, alpha * price, decay).join(
        openings.hint("merge"), day
    )
    return levels.select(
        *SERIES_KEY, "time_interval", price, smoothed.alias("smoothed_price")
    )


def _add_decayed_sum(
    rows: DataFrame, by: Sequence[str], value: Column, decay: float
) -> DataFrame:
    """Add ``level``: the sum of the values so far, each multiplied by ``decay`` per ``step`` since.

    This is a running sum of weighted values divided by the current weight. To stay within double
    precision, weights start afresh in each epoch; what lies more than a whole epoch back has
    decayed by a factor beyond 1e150.
    """
    epoch_steps = max(1, int(math.log(_MIN_WEIGHT) / math.log(decay)))
    weight = F.pow(lit(decay), epoch_steps - col("step") % epoch_steps)
    weighted = rows.withColumns(
        {"epoch": floor(col("step") / epoch_steps), "weight": weight}
    )
    term = value * col("weight")
    this_epoch = F.sum(term).over(Window.partitionBy(*by, "epoch").orderBy("step"))
    last_epoch = F.sum(term).over(
        Window.partitionBy(*by).orderBy("epoch").rangeBetween(-1, -1)
    )
    carried = zeroifnull(last_epoch) * (decay**epoch_steps / col("weight"))
    return weighted.withColumn("level", this_epoch / col("weight") + carried)
