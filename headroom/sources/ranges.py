"""Which days a load covers: a fixed range, or a lookback that ends at the first long outage.

A table of requests has ``request_id``, ``feed_id`` and ``run_date``, and the optional arguments
``start_date``, ``end_date``, ``max_days`` and ``missing_limit``.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    greatest,
    lag,
    least,
    lit,
    pmod,
    sequence,
    when,
)

from headroom.functions.times import date_literal
from headroom.operators.joins import lookup_join
from headroom.runtime import cached, write_scratch_table, get_shuffle_partitions
from headroom.sources.downloads import FILE_KEY, parse_file_records, get_present_files

LOOKBACK_DAYS = 30
MISSING_LIMIT = 10

# A file that more requests ask for is split into records by several tasks.
_REQUESTS_PER_REPLICA = 32


@dataclass(frozen=True)
class Scan:
    """One range of days for all feeds, both ends included. Without a limit no gap ends it."""

    start: date
    end: date
    missing_limit: int | None = None

    @classmethod
    def lookback(
        cls,
        today: date,
        max_days: int = LOOKBACK_DAYS,
        missing_limit: int = MISSING_LIMIT,
    ) -> "Scan":
        """Up to ``max_days`` back from today, until ``missing_limit`` days in a row are missing."""
        return cls(today - timedelta(days=max_days - 1), today, missing_limit)


def filter_days_until_gap(
    present: DataFrame, by: Sequence[str], end: Column, missing_limit: Column
) -> DataFrame:
    """Keep the present days that a walk back from ``end`` reaches before a long run of missing ones.

    ``present`` has one row per ``by`` group and present ``file_date``, so a group is bounded by
    the calendar. Missing days need no rows: they are the distance between neighbours. The newest
    day is always examined, and a null limit never ends the walk.
    """
    newest_first = Window.partitionBy(*by).orderBy(desc("file_date"))
    newer_day = coalesce(lag("file_date").over(newest_first), date_add(end, 1))
    gaps = present.withColumn("_gap", datediff(newer_day, "file_date") - 1)
    crossed = gaps.withColumn("_gap", F.max("_gap").over(newest_first))
    is_reached = (
        missing_limit.isNull()
        | (col("_gap") < missing_limit)
        | (col("file_date") == end)
    )
    return crossed.filter(is_reached).drop("_gap")


def get_scanned_files(log: DataFrame, scan: Scan) -> DataFrame:
    """The present files that a scan reaches in every feed. Other dates are never parsed."""
    return _apply_missing_limit(_files_in_range(log, scan), scan)


@contextmanager
def cached_scan(log: DataFrame, scan: Scan) -> Iterator[DataFrame]:
    """``scanned_files`` for the length of a block, in which no file is parsed twice."""
    with cached(_files_in_range(log, scan)) as files:
        yield _apply_missing_limit(files, scan)


def _files_in_range(log: DataFrame, scan: Scan) -> DataFrame:
    return get_present_files(
        log.filter(
            col("file_date").between(date_literal(scan.start), date_literal(scan.end))
        )
    )


def _apply_missing_limit(files: DataFrame, scan: Scan) -> DataFrame:
    """Only the dates of a feed meet in one task. Its files stay spread by feed and day."""
    if scan.missing_limit is None:
        return files
    days = filter_days_until_gap(
        files.select(*FILE_KEY),
        ["feed_id"],
        date_literal(scan.end),
        lit(scan.missing_limit),
    )
    return lookup_join(files, days, FILE_KEY, "semi")


def resolve_requests(requests: DataFrame) -> DataFrame:
    """Fill in each request's defaults. A start date fixes the range and lifts the missing limit."""
    is_fixed = col("start_date").isNotNull()
    end = coalesce("end_date", "run_date")
    n_days = greatest(coalesce("max_days", lit(LOOKBACK_DAYS)), lit(0))
    return requests.select(
        "request_id",
        "feed_id",
        coalesce("start_date", date_sub(end, n_days - 1)).alias("start_date"),
        end.alias("end_date"),
        when(~is_fixed, coalesce("missing_limit", lit(MISSING_LIMIT))).alias(
            "missing_limit"
        ),
        is_fixed.alias("is_fixed"),
    )


def day_range(requests: DataFrame) -> DataFrame:
    """One row per request and candidate day; ``scan_no`` counts from 1 at the newest."""
    n_days = datediff("end_date", "start_date") + 1
    days = resolve_requests(requests).withColumn(
        "scan_no", explode(when(n_days > 0, sequence(lit(1), n_days)))
    )
    file_date = date_sub("end_date", col("scan_no") - 1).alias("file_date")
    return days.select("request_id", "feed_id", file_date, "scan_no", "is_fixed")


def stop_after_gap(requests: DataFrame, log: DataFrame) -> DataFrame:
    """The present files that each request loads. Bodies that no request covers are not parsed."""
    return _get_reachable_days(*_expand_requests(requests, log)).drop("n_requests")


def load_date_range(requests: DataFrame, log: DataFrame) -> DataFrame:
    """The raw records that each request covers. Only requested files are assessed, and each of them once."""
    days, requested = _expand_requests(requests, log)
    files, _ = write_scratch_table(
        requested.select(*FILE_KEY, "fetch_id", "n_requests", "headings", "records"),
        "files",
    )
    copy_no = pmod(
        F.hash("request_id"), ceil(col("n_requests") / _REQUESTS_PER_REPLICA)
    ).alias("copy_no")
    readers = (
        _get_reachable_days(days, files)
        .groupBy(*FILE_KEY, copy_no)
        .agg(collect_list("request_id").alias("readers"))
    )
    # Each of these rows becomes a file's records many times over, so they must not be coalesced by their present size.
    copies = lookup_join(files, readers, FILE_KEY, "inner").repartition(
        get_shuffle_partitions(log.sparkSession), *FILE_KEY, "copy_no"
    )
    records = parse_file_records(copies, ["readers", *FILE_KEY])
    return records.select(explode("readers").alias("request_id"), *records.columns[1:])


def _expand_requests(
    requests: DataFrame, log: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """One row per request and day of its range, and the present files among those days with their ``n_requests``.

    Both are cut to the span that the requests and the log share, by which the scan skips files and row groups.
    """
    ranges = resolve_requests(requests)
    asked = ranges.agg(F.min("start_date"), F.max("end_date"))
    logged = log.agg(F.min("file_date"), F.max("file_date"))
    spans = asked.union(logged).collect()
    first = date_literal(max(start or date.max for start, _ in spans))
    last = date_literal(min(end or date.min for _, end in spans))
    start = greatest("start_date", first)
    end = least("end_date", last)
    days = ranges.withColumn(
        "file_date", explode(when(start <= end, sequence(start, end)))
    )
    wanted = days.groupBy(*FILE_KEY).agg(count("*").alias("n_requests"))
    fetches = lookup_join(
        log.filter(col("file_date").between(first, last)), wanted, FILE_KEY, "inner"
    )
    return days, get_present_files(fetches)


def _get_reachable_days(days: DataFrame, files: DataFrame) -> DataFrame:
    present = lookup_join(
        days, files.select(*FILE_KEY, "fetch_id", "n_requests"), FILE_KEY, "inner"
    )
    reached = filter_days_until_gap(
        present, ["request_id"], col("end_date"), col("missing_limit")
    )
    return reached.select("request_id", *FILE_KEY, "fetch_id", "n_requests")
