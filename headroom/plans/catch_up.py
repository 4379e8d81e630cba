"""Catch-up of any number of daily loads in a single pass over the download log.

Running the loads sequentially would clean each file about thirty times. Only the first load to read
a fetch can add rows from it, so that load is computed for every fetch, and each key is assigned to
the earliest load that contains it.
"""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    to_date,
    when,
)

from headroom.functions.times import date_literal, interval_literal
from headroom.layouts import CLEAN_SCHEMA
from headroom.operators.cleaning import clean_prices
from headroom.operators.metadata import build_load_metadata
from headroom.plans.ingest import append_new_keys
from headroom.plans.warehouse import Warehouse
from headroom.runtime import cached, checkpoint
from headroom.sources.downloads import (
    FILE_KEY,
    RECORD_ORDER,
    parse_file_records,
    parse_and_validate_fetches,
    get_latest_fetches,
)
from headroom.sources.ranges import LOOKBACK_DAYS, MISSING_LIMIT, filter_days_until_gap

# Scheduled time of the daily load, as an offset from midnight UTC.
DAILY_RUN_AT = timedelta(hours=23)

# When several fetches of a file first become visible to the same load, only the latest can be used.
_VERSION_KEY = [*FILE_KEY, "seen_from"]


def catch_up_daily_runs(
    download_log: DataFrame, warehouse: Warehouse, run_at: timedelta = DAILY_RUN_AT
) -> int:
    """Update the price table as if a load had run on each date of the log, and return the number of rows added.

    Rows get the timestamp of the load that would have appended them. The append is atomic and
    skips existing keys, so the job can be rerun after an interruption or when the log has grown.
    """
    prices = warehouse.prices.ensure(CLEAN_SCHEMA)
    last_run = _last_run_date(download_log)
    if last_run is None:
        return 0
    with cached(_file_versions(download_log, run_at)) as fetches:
        assigned_fetches = fetches.join(
            _assign_first_run_dates(fetches, date_literal(last_run)), _VERSION_KEY
        )
        records = parse_file_records(assigned_fetches, [*FILE_KEY, "run_date"])
        run_time = _run_timestamp(col("run_date"), run_at)
        append_result = append_new_keys(
            prices,
            clean_prices(records, run_time, RECORD_ORDER, load_order=["run_date"]),
        )
    warehouse.stamp(build_load_metadata(datetime.combine(last_run, time()) + run_at))
    return append_result.commit.n_written


def find_missed_files(
    download_log: DataFrame, run_at: timedelta = DAILY_RUN_AT
) -> DataFrame:
    """Return the valid files whose latest version no daily load has read, with the ``reason``.

    A file that arrived ``too_late`` for the lookback window needs a backfill. So does one marked ``behind_outage``,
    unless the gap is filled in time. ``not_due`` means the file's first load has not run yet.
    """
    last_run = date_literal(_last_run_date(download_log))
    fetches = checkpoint(
        _file_versions(download_log, run_at).drop("headings", "records")
    )
    valid_fetches = get_latest_fetches(fetches).filter(col("file_state") == "present")
    reason = (
        when(datediff("seen_from", "file_date") >= LOOKBACK_DAYS, "too_late")
        .when(greatest("seen_from", "file_date") > last_run, "not_due")
        .otherwise("behind_outage")
    )
    missed_fetches = valid_fetches.join(
        _assign_first_run_dates(fetches, last_run), _VERSION_KEY, "left_anti"
    )
    return missed_fetches.select(
        *FILE_KEY, "fetch_id", "fetched_at", "n_rows", reason.alias("reason")
    )


def _last_run_date(download_log: DataFrame) -> date | None:
    return download_log.agg(F.max(to_date("fetched_at"))).first()[0]


def _run_timestamp(run_date: Column, run_at: timedelta) -> Column:
    return run_date.cast("timestamp_ntz") + interval_literal(run_at)


def _file_versions(download_log: DataFrame, run_at: timedelta) -> DataFrame:
    """Parse and validate the latest fetch per file and ``seen_from``, the date of the first load after the fetch."""
    fetch_date = to_date("fetched_at")
    missed_todays_run = col("fetched_at") > _run_timestamp(fetch_date, run_at)
    fetches = download_log.withColumn(
        "seen_from", date_add(fetch_date, missed_todays_run.cast("int"))
    )
    return parse_and_validate_fetches(get_latest_fetches(fetches, _VERSION_KEY))


def _assign_first_run_dates(fetches: DataFrame, last_run: Column) -> DataFrame:
    """Return the ``run_date`` of the first load that reads each fetch, omitting fetches that are never read.

    A fetch is the current version of its file from ``seen_from`` until the next one supersedes it, and
    falls in the lookback window of at most ``LOOKBACK_DAYS`` loads.
    """
    superseded_on = lead("seen_from").over(
        Window.partitionBy(*FILE_KEY).orderBy("seen_from")
    )
    lookback_expires_on = date_add("file_date", LOOKBACK_DAYS)
    date_ranges = fetches.select(
        *_VERSION_KEY,
        "file_state",
        greatest("seen_from", "file_date").alias("first"),
        least(date_sub(least(superseded_on, lookback_expires_on), 1), last_run).alias(
            "last"
        ),
    )
    valid_ranges = date_ranges.filter(
        (col("file_state") == "present") & (col("first") <= col("last"))
    )
    candidate_runs = valid_ranges.withColumn(
        "run_date", explode(sequence("first", "last"))
    )
    eligible_runs = filter_days_until_gap(
        candidate_runs, ["feed_id", "run_date"], col("run_date"), lit(MISSING_LIMIT)
    )
    return eligible_runs.groupBy(*_VERSION_KEY).agg(F.min("run_date").alias("run_date"))
