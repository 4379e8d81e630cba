"""Build download URLs for the daily files from crawls of each feed's listing page."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    base64,
    coalesce,
    col,
    concat,
    count,
    desc,
    encode,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    translate,
    try_validate_utf8,
    unbase64,
    when,
)

from headroom.market import FALLBACK_BASE_PATH, FILE_PREFIX, LINK_PARAMETER, SOURCE_URL
from headroom.operators.dedup import first_per_key
from headroom.sources.downloads import FILE_KEY

_LINK_PATTERN = f"{LINK_PARAMETER}=([A-Za-z0-9+/=]+)"


def discover_base_paths(
    pages: DataFrame, fallback_path: str = FALLBACK_BASE_PATH
) -> DataFrame:
    """Replace each page's ``html`` with ``base_path``, the directory of its first file link.

    Pages with no link, or whose link is not padded base64-encoded UTF-8, use ``fallback_path``
    and are flagged with ``used_fallback``.
    """
    token, path = col("_token"), col("_path")
    is_base64 = token.rlike(r"\A[^=]++={0,2}\z") & (length(token) % 4 == 0)
    decoded_path = when(is_base64, try_validate_utf8(unbase64(token).cast("string")))
    directory = concat(regexp_replace(path, r"/[^/]*+\z", ""), lit("/"))
    return (
        pages.withColumn("_token", regexp_extract("html", _LINK_PATTERN, 1))
        .withColumn("_path", decoded_path)
        .withColumns(
            {
                "base_path": coalesce(directory, lit(fallback_path)),
                "used_fallback": path.isNull(),
            }
        )
        .drop("html", "_token", "_path")
    )


def build_file_manifest(
    days: DataFrame,
    pages: DataFrame,
    fallback_path: str = FALLBACK_BASE_PATH,
    fallback_url: str = SOURCE_URL,
) -> DataFrame:
    """Build the path, token and download URL of each requested file from its feed's latest crawl."""
    crawls = discover_base_paths(pages, fallback_path)
    latest_crawls = first_per_key(
        crawls, ["feed_id"], [desc("crawled_at"), desc("page_id")]
    )
    request_counts = days.groupBy(*FILE_KEY).agg(count("*").alias("n_requests"))
    date_str = replace(col("file_date").cast("string"), lit("-"))
    path = concat(
        coalesce("base_path", lit(fallback_path)),
        lit(FILE_PREFIX),
        date_str,
        lit(".csv"),
    )
    # Remove the line breaks that Spark inserts into base64 output every 76 characters.
    token = translate(base64(encode(path, "UTF-8")), "\r\n", "")
    url = concat(coalesce("url", lit(fallback_url)), lit(f"?{LINK_PARAMETER}="), token)
    return request_counts.join(latest_crawls, "feed_id", "left").select(
        *FILE_KEY,
        "n_requests",
        path.alias("file_path"),
        token.alias("token"),
        url.alias("download_url"),
    )


def find_pending_downloads(manifest: DataFrame, availability: DataFrame) -> DataFrame:
    """Return the manifest files still to download, i.e. those not marked ``present`` by ``mark_available``.

    ``reason`` is the ``file_state`` of the latest attempt, or ``unfetched`` if there was none.
    """
    reason = coalesce("file_state", lit("unfetched"))
    pending = manifest.join(availability, list(FILE_KEY), "left").filter(
        reason != "present"
    )
    return pending.select(
        *FILE_KEY, reason.alias("reason"), "n_requests", "download_url"
    )
