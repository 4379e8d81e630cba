"""CSV exports that are published at a stable path and round-trip losslessly."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from headroom.functions.numbers import finite_or_null
from headroom.functions.times import format_timestamp
from headroom.operators.columns import named
from headroom.sources.filesystem import Folder

CURRENT = "current"

_MANIFEST = "_export.json"
_SCHEMA = "_schema.json"
# By default Spark trims values on write and escapes quotes with a backslash.
_LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@contextmanager
def replacing_export(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging directory that is promoted to ``path/current`` if the block succeeds.

    The previous export is deleted if this process wrote it. An export from an earlier run is
    kept under an underscore-prefixed name, which Spark and Hadoop readers skip. Files added
    under ``path`` by other writers keep their paths.
    """
    root = Folder(spark, path)
    staging_name = f"_export-{uuid.uuid4().hex}"
    staging = Folder(spark, f"{path}/{staging_name}")
    current = Folder(spark, f"{path}/{CURRENT}")
    if root.names(CURRENT) and not current.names(_MANIFEST):
        raise FileExistsError(
            f"{path}/{CURRENT} is not an export, so it will not be replaced"
        )
    try:
        yield f"{path}/{staging_name}"
        staging.create_text(
            _MANIFEST,
            json.dumps({"name": staging_name, "entries": [_MANIFEST, *staging.tree()]}),
        )
    except Exception:
        staging.claim()
        staging.remove_claimed()
        raise
    staging.claim()
    if not root.names(CURRENT):
        root.rename(staging_name, CURRENT)
        return

    previous_manifest = json.loads(current.read_text(_MANIFEST))
    untracked_entries = (
        set(current.tree()) - set(previous_manifest["entries"]) - set(staging.tree())
    )
    root.rename(CURRENT, previous_manifest["name"])
    root.rename(staging_name, CURRENT)
    for entry in untracked_entries:
        if entry.rpartition("/")[0] not in untracked_entries:
            root.rename(f"{previous_manifest['name']}/{entry}", f"{CURRENT}/{entry}")
    Folder(spark, f"{path}/{previous_manifest['name']}").remove_claimed()


class CsvExport:
    """A CSV export stored in ``folder``, a subdirectory of ``path``. Every file has a header row."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.folder = f"{path}/{CURRENT}"

    def replace(
        self, df: DataFrame, rows_per_file: int = 1_000_000, quote_empty: bool = True
    ) -> "CsvExport":
        """Overwrite the export. Nulls become empty cells, as do empty strings if ``quote_empty`` is false."""
        options = {
            **_LOSSLESS_CSV_OPTIONS,
            "maxRecordsPerFile": rows_per_file,
            "emptyValue": '""' if quote_empty else "",
        }
        with replacing_export(self.spark, self.path) as staging_path:
            df.write.options(**options).csv(staging_path)
            Folder(self.spark, staging_path).create_text(_SCHEMA, df.schema.json())
        return self

    def read(self) -> DataFrame:
        """Read the export using its saved schema."""
        schema = StructType.fromJson(
            json.loads(Folder(self.spark, self.folder).read_text(_SCHEMA))
        )
        # Spark also reads quoted empty strings as null unless nullValue is a sentinel that never occurs in the data.
        options = {
            **_LOSSLESS_CSV_OPTIONS,
            "multiLine": True,
            "nullValue": uuid.uuid4().hex,
            "pathGlobFilter": "part-*.csv",
        }
        return self.spark.read.schema(schema).options(**options).csv(self.folder)


def write_csv(df: DataFrame, path: str) -> CsvExport | None:
    """Export ``df`` to CSV unchanged. If it is empty, write nothing and return ``None``."""
    return None if df.isEmpty() else CsvExport(df.sparkSession, path).replace(df)


def sanitize_for_export(df: DataFrame) -> DataFrame:
    """Prepare values for a spreadsheet: timestamps become second-precision strings, non-finite numbers become null."""

    def sanitize_column(field: StructField) -> Column:
        column = named(field.name)
        if isinstance(field.dataType, (DoubleType, FloatType)):
            column = finite_or_null(column)
        elif isinstance(field.dataType, (TimestampType, TimestampNTZType)):
            column = format_timestamp(column)
        return column.alias(field.name)

    return df.select(*map(sanitize_column, df.schema.fields))
