"""File-based tables with atomic appends and overwrites.

Spark's built-in overwrite deletes the old rows before the new ones exist. Here every write goes to
a new folder, and only then is a commit file added to ``_commits`` listing the folders that make up
the table. A failed write is therefore never visible. Old versions remain until ``expire`` is called,
which deletes those written by the same process and reports the rest. Concurrent writers are not supported.
"""

import functools
import json
import re
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import collect_set, count, lit, regexp_extract, to_date
from pyspark.sql.types import StructType

from headroom.operators.columns import align_to_schema
from headroom.runtime import SMALL_TASK_SETTINGS, SPLIT_SETTING, small_tasks
from headroom.sources.filesystem import Folder

_WRITE_PREFIX = "write-"
_WRITE_PATTERN = _WRITE_PREFIX + "[0-9a-f]" * 32
_COMMIT_FILE_PATTERN = "[0-9]" * 12 + ".json"
DATE_COLUMN = "interval_date"

# Retain the previous version for readers that are still using it.
RETAINED_VERSIONS = 2


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return (
        spark.range(1)
        .select(*[lit(None).cast(field.dataType).alias(field.name) for field in schema])
        .limit(0)
    )


def read_in_small_splits(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet with the ``small_tasks`` split size, whenever it is evaluated, without reconfiguring ``spark``."""
    if spark.conf.get(SPLIT_SETTING, None) is not None:
        return spark.read.parquet(path)
    read_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - read_session.conf.getAll.items():
        if spark.conf.isModifiable(key) or not key.startswith("spark."):
            read_session.conf.set(key, value)
    read_session.conf.set(SPLIT_SETTING, SMALL_TASK_SETTINGS[SPLIT_SETTING])
    scan_df = read_session.read.parquet(path)
    # A scan uses the split size of its own session. The union, which Catalyst removes, rebinds it to the caller's.
    return create_empty_df(spark, scan_df.schema).union(scan_df)


@dataclass(frozen=True)
class Commit:
    """Metadata for a completed write: the folders it added and the resulting table snapshot."""

    version: int
    tag: str | None
    n_written: int
    written: list[str]
    folders: list[str]
    schema: dict

    @property
    def columns(self) -> StructType:
        """The table schema as of this commit."""
        return StructType.fromJson(self.schema)


@dataclass(frozen=True)
class ExpirationResult:
    """Paths that no retained version references, split into those deleted and those this process may not delete."""

    removed: list[str]
    left: list[str]


class Table:
    """A Parquet table stored at ``path``.

    A write may include a ``tag``, such as a micro-batch ID. Repeating the table's latest
    tag writes nothing and returns the existing commit, which makes retries idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._commits = Folder(spark, f"{path}/_commits")
        self._read_note = functools.lru_cache(maxsize=1)(self._commits.read_text)

    def latest_commit(self) -> Commit | None:
        """Return the latest commit, or ``None`` if the table does not exist."""
        return next(iter(self._last_commits(1)), None)

    def commit_tagged(self, tag: str | None) -> Commit | None:
        """Return the latest commit if it has the given tag, otherwise ``None``."""
        latest = self.latest_commit() if tag else None
        return latest if latest and latest.tag == tag else None

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return self.latest_commit() is not None

    def ensure(self, schema: StructType | str) -> "Table":
        """Create an empty table if it does not exist."""
        if not self.exists():
            schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
            self.record(Commit(1, None, 0, [], [], schema.toNullable().jsonValue()))
        return self

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the DataFrame until this version expires."""
        commit = self._required_commit()
        return self._rows(commit.folders, commit)

    def read_written(self, commit: Commit) -> DataFrame:
        """Read only the rows written by the given commit."""
        return self._rows(commit.written, commit)

    def read_added_since(self, base_commit: Commit) -> DataFrame:
        """Read the rows written after ``base_commit``."""
        commit = self._required_commit()
        return self._rows(
            sorted(set(commit.folders) - set(base_commit.folders)), commit
        )

    def append(self, df: DataFrame, tag: str | None = None) -> Commit:
        """Append rows, aligned to the table schema by column name. Existing files are not modified."""
        previous_commit = self.latest_commit()
        if previous_commit is None:
            return self._write(df, previous_commit, [], tag)
        return self._write(
            align_to_schema(df, previous_commit.columns),
            previous_commit,
            previous_commit.folders,
            tag,
        )

    def replace(self, df: DataFrame, tag: str | None = None) -> Commit:
        """Overwrite the schema and all rows. ``df`` may be derived from this table."""
        return self._write(df, self.latest_commit(), [], tag)

    def record(self, commit: Commit) -> None:
        """Publish a commit to readers. Fails if another writer has committed in the meantime."""
        temp_file = f"{uuid.uuid4().hex}.draft"
        commit_file = f"{commit.version:012d}.json"
        self._commits.create_text(temp_file, json.dumps(asdict(commit)))
        self._commits.rename(temp_file, commit_file)
        self._commits.claim([commit_file])

    def current_folders(self) -> list[str]:
        """Return the folder paths of the current snapshot, for use by external readers."""
        return self._paths(self._required_commit().folders)

    def unused_folders(self, keep: int = 1) -> list[str]:
        """Return folders unreferenced by the last ``keep`` versions: superseded, failed and in-progress writes."""
        return self._paths(self._unused(keep))

    def expire(self, keep: int = RETAINED_VERSIONS) -> ExpirationResult:
        """Delete the commit files and data of all but the last ``keep`` versions, if this process wrote them.

        Retained versions are never modified, so this is safe to interrupt and rerun.
        """
        if keep < 1:
            raise ValueError("The current version must be kept")
        expired_commit_files = self._commits.names(_COMMIT_FILE_PATTERN)[:-keep]
        is_removed = {
            f"_commits/{file}": self._commits.remove_claimed(file)
            for file in expired_commit_files
        }
        for name in self._unused(keep):
            write_dir, _, partition_dir = name.partition("/")
            is_removed[name] = Folder(
                self.spark, f"{self.path}/{write_dir}"
            ).remove_claimed(partition_dir)
        return ExpirationResult(
            *(
                self._paths(name for name in is_removed if is_removed[name] == removed)
                for removed in (True, False)
            )
        )

    def read_all_files(self) -> DataFrame:
        """Read every data file in storage, including those outside the current snapshot."""
        return self._rows(
            Folder(self.spark, self.path).names(_WRITE_PATTERN), self._required_commit()
        )

    def _unused(self, keep: int) -> list[str]:
        referenced = {
            name for commit in self._last_commits(keep) for name in commit.folders
        }
        referenced_writes = {name.partition("/")[0] for name in referenced}
        root = Folder(self.spark, self.path)
        unused_partitions = (
            name
            for name in root.names(f"{_WRITE_PATTERN}/{DATE_COLUMN}=*")
            if name not in referenced
        )
        unused_writes = [
            name for name in root.names(_WRITE_PATTERN) if name not in referenced_writes
        ]
        return unused_writes + [
            name
            for name in unused_partitions
            if name.partition("/")[0] in referenced_writes
        ]

    def _last_commits(self, n: int) -> list[Commit]:
        return [
            Commit(**json.loads(self._read_note(file)))
            for file in self._commits.names(_COMMIT_FILE_PATTERN)[-n:]
        ]

    def _required_commit(self) -> Commit:
        commit = self.latest_commit()
        if commit is None:
            raise FileNotFoundError(f"There is no table at {self.path}")
        return commit

    def _write(
        self,
        df: DataFrame,
        previous_commit: Commit | None,
        base_folders: list[str],
        tag: str | None,
        grouped: bool = False,
    ) -> Commit:
        if tag and previous_commit and previous_commit.tag == tag:
            return previous_commit
        folder = f"{_WRITE_PREFIX}{uuid.uuid4().hex}"
        observation = Observation()
        with small_tasks(df.sparkSession):
            self._save(
                self._arrange(df, grouped).observe(observation, count("*").alias("n")),
                f"{self.path}/{folder}",
            )
        Folder(self.spark, f"{self.path}/{folder}").claim()
        n_written = observation.get["n"]
        new_folders = (
            self._data_folders(folder) if n_written or not base_folders else []
        )
        version = previous_commit.version + 1 if previous_commit else 1
        commit = Commit(
            version,
            tag,
            n_written,
            new_folders,
            base_folders + new_folders,
            df.schema.toNullable().jsonValue(),
        )
        self.record(commit)
        return commit

    def _rows(self, folders: Sequence[str], commit: Commit) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, commit.columns)
        return (
            self.spark.read.schema(commit.columns)
            .option("recursiveFileLookup", True)
            .parquet(*self._paths(folders))
        )

    def _paths(self, folders: Iterable[str]) -> list[str]:
        return [f"{self.path}/{name}" for name in folders]

    def _arrange(self, df: DataFrame, grouped: bool) -> DataFrame:
        return df

    def _save(self, df: DataFrame, folder: str) -> None:
        _parquet_writer(df).parquet(folder)

    def _data_folders(self, folder: str) -> list[str]:
        return [folder]


class DatePartitionedTable(Table):
    """A table partitioned by the date of one column.

    Loads and corrections list, read and rewrite only the affected partitions.
    """

    def __init__(self, spark: SparkSession, path: str, column: str = "time_interval"):
        super().__init__(spark, path)
        self.column = column

    def dates_of(self, df: DataFrame) -> list[date]:
        """Return the distinct partition dates of ``df``. Dates have low cardinality, so collecting them is safe."""
        return df.agg(collect_set(to_date(self.column))).first()[0]

    def read(self, dated: bool = False) -> DataFrame:
        """Read the current snapshot. ``dated`` adds ``interval_date``; filtering on it prunes other dates' files."""
        commit = self._required_commit()
        df = self._rows(commit.folders, commit)
        if not dated:
            return df
        partition_date = regexp_extract(
            "_metadata.file_path", r"=([\d-]+)/[^/]*\z", 1
        ).try_cast("date")
        return df.withColumn(
            DATE_COLUMN, partition_date if commit.folders else to_date(self.column)
        )

    def dates(self) -> list[date]:
        """Return the table's partition dates in ascending order."""
        return sorted(
            set(map(_parse_partition_date, self._required_commit().folders)) - {None}
        )

    def read_dates(self, dates: Iterable[date]) -> DataFrame:
        """Read the partitions for the given dates."""
        commit = self._required_commit()
        target_dates = set(dates)
        return self._rows(
            [
                name
                for name in commit.folders
                if _parse_partition_date(name) in target_dates
            ],
            commit,
        )

    def replace_dates(
        self, dates: Iterable[date], df: DataFrame, grouped: bool = False
    ) -> Commit:
        """Overwrite the given partitions. Set ``grouped`` to skip the shuffle if ``df`` is already grouped by date."""
        previous_commit = self._required_commit()
        target_dates = set(dates)
        base_folders = [
            name
            for name in previous_commit.folders
            if _parse_partition_date(name) not in target_dates
        ]
        return self._write(
            align_to_schema(df, previous_commit.columns),
            previous_commit,
            base_folders,
            None,
            grouped,
        )

    def _arrange(self, df: DataFrame, grouped: bool) -> DataFrame:
        dated_df = df.withColumn(DATE_COLUMN, to_date(self.column))
        # Rebalancing coalesces a small partition into one file and still splits a skewed one across many tasks.
        return dated_df if grouped else dated_df.hint("rebalance", DATE_COLUMN)

    def _save(self, df: DataFrame, folder: str) -> None:
        _parquet_writer(df).partitionBy(DATE_COLUMN).parquet(folder)

    def _data_folders(self, folder: str) -> list[str]:
        return Folder(self.spark, self.path).names(f"{folder}/{DATE_COLUMN}=*")


def _parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer that disables costly size and string column statistics for price tables.

    Prices are ordered by time, so each file spans the full range of string values and these statistics
    do not help data skipping. Timestamp and numeric columns keep their min/max statistics.
    """
    if "time_interval" not in df.columns:
        return df.write
    string_stats_keys = [
        f"parquet.column.statistics.enabled#{name}"
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    return df.write.options(
        **dict.fromkeys(
            ["parquet.size.statistics.enabled", *string_stats_keys], "false"
        )
    )


def _parse_partition_date(folder: str) -> date | None:
    """Parse the date from a partition folder name, or return ``None`` for the null partition."""
    match = re.search(r"=(\d{4}-\d\d-\d\d)$", folder)
    return date.fromisoformat(match[1]) if match else None
