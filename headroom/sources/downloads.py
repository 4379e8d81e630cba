"""Read and parse the download log, which has one row per attempt to fetch a feed's daily file.

Its columns are ``fetch_id``, ``feed_id``, ``file_date``, ``fetched_at``, ``http_status`` and
``body``. Each response body is parsed in place using its own header, so files may differ in
the order, case and number of their columns.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_max,
    arrays_zip,
    coalesce,
    col,
    concat,
    convert_timezone,
    desc,
    exists,
    explode,
    get,
    lit,
    lower,
    map_filter,
    map_from_entries,
    nullif,
    octet_length,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    size,
    to_json,
    transform,
    try_validate_utf8,
    when,
    xxhash64,
)

from headroom.functions.cells import (
    cells_at,
    leftmost_indexes,
    string_array_literal,
    make_names_unique,
)
from headroom.functions.csv_text import (
    count_fields,
    csv_records,
    csv_values,
    has_unclosed_quote,
)
from headroom.functions.reuse import built_once
from headroom.functions.text import null_if_empty
from headroom.layouts import RAW_COLUMNS
from headroom.market import FILE_PREFIX
from headroom.operators.columns import lowercase_columns
from headroom.operators.dedup import first_per_key
from headroom.operators.filters import filter_without_pushdown

LOG_SCHEMA = "fetch_id bigint, feed_id bigint, file_date date, fetched_at timestamp_ntz, http_status int, body string"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
FILE_KEY = ("feed_id", "file_date")

# Sort key that orders records across files.
RECORD_ORDER = ("file_date", "feed_id", "line_no")

# A response of this many bytes or fewer is treated as an error message, regardless of HTTP status.
SHORT_REPLY_BYTES = 300

# Strings parsed as null, matching the defaults of pandas' CSV reader.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Holds the fields that are too rare to get their own column in the combined table.
OVERFLOW_COLUMN = "other_columns"


def read_landing_folder(
    spark: SparkSession, path: str, feed_id: int = 0, streaming: bool = False
) -> DataFrame:
    """Read the daily files under ``path`` as a batch or streaming download log.

    The feed ID comes from the enclosing ``feed_id=<n>`` folder, if there is one, and the fetch
    time is the file's modification time. A stream reads each path once, so a re-fetched file
    must land in a new subfolder. Filters on ``file_date`` are evaluated against file names,
    so files for other dates are pruned without being opened.
    """
    reader = (
        (spark.readStream if streaming else spark.read)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
    )
    files = reader.load(
        path, pathGlobFilter=f"{FILE_PREFIX}*.csv", recursiveFileLookup=True
    )
    iso_date = regexp_replace(
        "_metadata.file_name",
        rf"\A{FILE_PREFIX}(\d{{4}})(\d\d)(\d\d)\.csv\z",
        "$1-$2-$3",
    )
    path_feed_id = null_if_empty(regexp_extract("path", r"/feed_id=(\d+)/", 1)).cast(
        "long"
    )
    return files.select(
        xxhash64("path", "modificationTime").alias("fetch_id"),
        coalesce(path_feed_id, lit(feed_id)).alias("feed_id"),
        iso_date.try_cast("date").alias("file_date"),
        convert_timezone(None, lit("UTC"), "modificationTime").alias("fetched_at"),
        lit(200).alias("http_status"),
        try_validate_utf8(col("content").cast("string")).alias("body"),
    ).where(col("file_date").isNotNull())


@built_once
def reply_bytes() -> Column:
    """Return the response body size in UTF-8 bytes, or 0 after a timeout."""
    return coalesce(octet_length("body"), lit(0)).cast("long")


@built_once
def is_good_reply() -> Column:
    """Check that a fetch returned HTTP 200 with a body long enough to be a data file."""
    return col("http_status").eqNullSafe(200) & (reply_bytes() > SHORT_REPLY_BYTES)


def get_latest_fetches(log: DataFrame, keys: Sequence[str] = FILE_KEY) -> DataFrame:
    """Return the latest fetch for each file, even if it failed and an earlier one succeeded."""
    return first_per_key(log, keys, [desc("fetched_at"), desc("fetch_id")])


def parse_and_validate_fetches(log: DataFrame) -> DataFrame:
    """Replace each body with its parsed ``headings`` and data ``records``, and add a validation status.

    ``file_state`` is ``failed``, ``short``, ``malformed``, ``empty`` or ``present``; ``n_rows``
    is the record count for ``present`` files.
    """
    n_rows = when(col("file_state") == "present", size("records") - 1)
    return (
        log.withColumns(
            {
                "n_bytes": reply_bytes(),
                "records": when(is_good_reply(), csv_records("body")),
            }
        )
        .withColumn("header", get("records", 0))
        .withColumn("headings", csv_values("header"))
        .withColumn("file_state", _file_state())
        .withColumns(
            {"n_rows": n_rows.cast("long"), "records": F.slice("records", 2, n_rows)}
        )
        .drop("body", "header")
    )


@built_once
def _file_state() -> Column:
    has_extra_fields = array_max(transform("records", count_fields)) > size("headings")
    return (
        when(~col("http_status").eqNullSafe(200), "failed")
        .when(col("n_bytes") <= SHORT_REPLY_BYTES, "short")
        .when(exists("records", has_unclosed_quote) | has_extra_fields, "malformed")
        .when(size("records") < 2, "empty")
        .otherwise("present")
    )


def mark_available(log: DataFrame) -> DataFrame:
    """Return the validation status of the latest fetch for each feed and date."""
    validated = parse_and_validate_fetches(get_latest_fetches(log))
    return validated.select(*FILE_KEY, "fetch_id", "n_bytes", "file_state", "n_rows")


def get_usable_fetches(log: DataFrame) -> DataFrame:
    """Return the fetches that ``parse_and_validate_fetches`` marks as ``present``."""
    return filter_without_pushdown(
        parse_and_validate_fetches(log), ["file_state"], col("file_state") == "present"
    )


def get_present_files(log: DataFrame) -> DataFrame:
    """Return the files whose latest fetch is usable. All other dates are treated as missing."""
    return get_usable_fetches(get_latest_fetches(log))


def lowercase_headers() -> Column:
    """Lowercase a file's headers for matching, without trimming whitespace."""
    return transform("headings", lambda header: lower(header))


def parse_file_records(
    files: DataFrame, passthrough_columns: Sequence[str] = FILE_KEY
) -> DataFrame:
    """Parse usable files into one row per record: ``passthrough_columns``, ``line_no`` and the six raw fields."""
    return _parse_records(
        files.withColumn("names", lowercase_headers()), passthrough_columns, RAW_COLUMNS
    )


def parse_file_records_with_extras(
    files: DataFrame, max_columns: int = 1000
) -> DataFrame:
    """Parse records like ``parse_file_records`` and append the extra columns found in any file.

    Duplicate names get a suffix. To cap the table width, only the ``max_columns`` extra columns found in
    the most files are appended. The rest are stored in ``other_columns`` as one JSON object per record.
    """
    reserved_names = [*FILE_KEY, "line_no", OVERFLOW_COLUMN]
    headers = transform(
        lowercase_headers(), lambda name: when(name == "", "unnamed").otherwise(name)
    )
    unique_names = make_names_unique(
        concat(string_array_literal(reserved_names), headers)
    )
    files = files.withColumn(
        "names", F.slice(unique_names, len(reserved_names) + 1, size("headings"))
    )
    extra_names = files.select(
        explode(array_except("names", string_array_literal(RAW_COLUMNS))).alias("name")
    )
    most_common = (
        extra_names.groupBy("name")
        .count()
        .orderBy(desc("count"), "name")
        .limit(max_columns + 1)
        .collect()
    )
    extra_columns = sorted(name for name, _ in most_common[:max_columns])
    return _parse_records(
        files,
        FILE_KEY,
        [*RAW_COLUMNS, *extra_columns],
        overflow=len(most_common) > max_columns,
    )


def _parse_records(
    files: DataFrame,
    passthrough_columns: Sequence[str],
    columns: Sequence[str],
    overflow: bool = False,
) -> DataFrame:
    indexed = files.select(
        *passthrough_columns,
        "names",
        "records",
        leftmost_indexes("names", columns).alias("indexes"),
    )
    # Every file has at least one record. posexplode_outer stops Catalyst from re-parsing the file to check that.
    records = indexed.select(
        *passthrough_columns,
        "names",
        "indexes",
        posexplode_outer("records").alias("index", "record"),
    )
    line_no = (col("index") + 1).cast("long").alias("line_no")
    parsed = records.select(
        *passthrough_columns,
        line_no,
        "names",
        "indexes",
        csv_values("record").alias("values"),
    )
    fields = dict(_replace_null_tokens_in_fields(tuple(columns)))
    if overflow:
        values_by_name = map_from_entries(
            arrays_zip("names", transform("values", _replace_null_tokens))
        )
        overflow_values = map_filter(
            values_by_name, lambda name, _: ~name.isin(*columns)
        )
        fields[OVERFLOW_COLUMN] = nullif(to_json(overflow_values), lit("{}"))
    return parsed.select(*passthrough_columns, "line_no", *fields.values()).toDF(
        *passthrough_columns, "line_no", *fields
    )


def _replace_null_tokens(value: Column) -> Column:
    return when(~value.isin(*NULL_TOKENS), value)


@built_once
def _replace_null_tokens_in_fields(columns: tuple[str, ...]) -> Mapping[str, Column]:
    """Replace null tokens per field so Spark can use codegen; higher-order array functions are interpreted."""
    return {
        name: _replace_null_tokens(cell)
        for name, cell in cells_at("values", "indexes", columns).items()
    }


def read_daily_csv(log: DataFrame) -> DataFrame:
    """Parse all ``present`` files into one raw table, aligned by column name."""
    return parse_file_records(get_present_files(log))


def union_days(spark: SparkSession, daily_tables: Sequence[DataFrame]) -> DataFrame:
    """Union raw tables by case-insensitive column name, filling missing columns with null."""
    empty_table = spark.range(0).select(
        *[lit(None).cast("string").alias(name) for name in RAW_COLUMNS]
    )
    return reduce(
        lambda acc, df: acc.unionByName(
            lowercase_columns(df), allowMissingColumns=True
        ),
        daily_tables,
        empty_table,
    )
