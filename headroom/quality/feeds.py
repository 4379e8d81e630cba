"""Availability and consistency checks on the feeds' daily files."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    inline_outer,
    lead,
    lit,
    size,
    split,
    struct,
    transform,
    when,
)

from headroom.functions.cells import find_missing_names
from headroom.functions.times import date_literal
from headroom.layouts import RAW_COLUMNS
from headroom.operators.joins import lookup_join
from headroom.operators.ordering import add_position
from headroom.runtime import checkpoint
from headroom.sources.downloads import (
    FILE_KEY,
    is_good_reply,
    lowercase_headers,
    mark_available,
    get_present_files,
)
from headroom.sources.ranges import MISSING_LIMIT


def detect_header_drift(download_log: DataFrame) -> DataFrame:
    """Report each feed's distinct headers with their date range, missing required columns and extra column count."""
    missing_columns = find_missing_names(lowercase_headers(), sorted(RAW_COLUMNS))
    headers = (
        get_present_files(download_log)
        .groupBy("feed_id", "headings")
        .agg(
            count("*").alias("n_files"),
            F.min("file_date").alias("first_date"),
            F.max("file_date").alias("last_date"),
        )
    )
    return headers.select(
        "feed_id",
        array_join("headings", "|").alias("header_text"),
        "n_files",
        "first_date",
        "last_date",
        array_join(missing_columns, ",").alias("missing_columns"),
        (size("headings") - len(RAW_COLUMNS) + size(missing_columns)).alias("n_extra"),
    )


def find_feed_outages(
    download_log: DataFrame, missing_limit: int = MISSING_LIMIT
) -> DataFrame:
    """Find each feed's periods of consecutive missing days within the log's date range.

    ``n_unfetched`` counts the days with no fetch attempt, and ``stops_scan`` flags outages long
    enough to stop a lookback before it reaches older files.
    """
    start_date, end_date = map(
        date_literal, download_log.agg(F.min("file_date"), F.max("file_date")).first()
    )
    fetched = mark_available(download_log).select(
        *FILE_KEY, (col("file_state") == "present").alias("is_present")
    )
    # Outages are gaps between present days, so add a sentinel present day per feed just before the log starts.
    sentinels = download_log.select(
        "feed_id", date_sub(start_date, 1), lit(True)
    ).distinct()
    feed_window = Window.partitionBy("feed_id")
    last_present = F.max(when(col("is_present"), col("file_date"))).over(
        feed_window.orderBy("file_date")
    )
    next_present = lead("last_present").over(feed_window.orderBy("last_present"))
    n_days = datediff("last_date", "last_present")
    return (
        fetched.union(sentinels)
        .withColumn("last_present", last_present)
        .groupBy("feed_id", "last_present")
        .agg(count_if(~col("is_present")).cast("int").alias("n_unusable"))
        .withColumn("last_date", coalesce(date_sub(next_present, 1), end_date))
        .filter(n_days > 0)
        .select(
            "feed_id",
            date_add("last_present", 1).alias("first_date"),
            "last_date",
            n_days.alias("n_days"),
            (n_days - col("n_unusable")).alias("n_unfetched"),
            (n_days >= missing_limit).alias("stops_scan"),
        )
    )


def diff_file_revisions(download_log: DataFrame) -> DataFrame:
    """Diff each successful fetch of a file against the previous one, counting added and removed lines.

    Fetches are paired by ID first. Bodies are joined only for refetched files, and are split
    into lines only if they differ.
    """
    fetch_pairs = checkpoint(_pair_consecutive_fetches(download_log))
    paired_ids = fetch_pairs.select(
        explode(array("fetch_id", "previous_fetch_id")).alias("fetch_id")
    )
    matched_bodies = lookup_join(
        download_log.select("fetch_id", "body"), paired_ids, ["fetch_id"], "semi"
    )
    bodies = matched_bodies.dropDuplicates(["fetch_id"]).hint("merge")
    body_pairs = (
        fetch_pairs.join(bodies.toDF("previous_fetch_id", "old"), "previous_fetch_id")
        .join(bodies.toDF("fetch_id", "new"), "fetch_id")
        .withColumn("identical", col("old") == col("new"))
    )

    def split_signed_lines(body_column: str, sign: int) -> Column:
        lines = array_remove(split(body_column, r"\r?\n"), "")
        return transform(
            lines, lambda line: struct(line.alias("line"), lit(sign).alias("sign"))
        )

    pair_columns = ["fetch_id", *FILE_KEY, "previous_fetch_id", "identical"]
    signed_lines = when(
        ~col("identical"),
        concat(split_signed_lines("new", 1), split_signed_lines("old", -1)),
    )
    net_change = col("surplus")
    return (
        body_pairs.select(*pair_columns, inline_outer(signed_lines))
        .groupBy(*pair_columns, "line")
        .agg(F.sum("sign").alias("surplus"))
        .groupBy(*pair_columns)
        .agg(
            F.sum(greatest(net_change, lit(0))).alias("n_added"),
            F.sum(greatest(-net_change, lit(0))).alias("n_removed"),
        )
    )


def _pair_consecutive_fetches(download_log: DataFrame) -> DataFrame:
    """Return each successful refetch of a file with its ``previous_fetch_id``."""
    sort_columns = [*FILE_KEY, "fetched_at", "fetch_id"]
    fetches = add_position(
        download_log.filter(is_good_reply()).select(*sort_columns).distinct(),
        sort_columns,
    )
    # Self-join on position instead of using lag, which would send all of a file's fetches to one task.
    previous_fetches = fetches.select(
        *FILE_KEY,
        (col("position") + 1).alias("position"),
        col("fetch_id").alias("previous_fetch_id")
    )
    return fetches.join(previous_fetches, [*FILE_KEY, "position"]).select(
        "fetch_id", *FILE_KEY, "previous_fetch_id"
    )
