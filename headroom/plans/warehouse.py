"""Warehouse tables maintained by the jobs."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, SparkSession

from headroom.operators.metadata import METADATA_SCHEMA, upsert_metadata
from headroom.runtime import new_scratch_path
from headroom.sources.filesystem import Folder
from headroom.sources.tables import DatePartitionedTable, Table


@dataclass(frozen=True)
class Warehouse:
    """A collection of tables, each stored at ``root/<name>`` unless overridden in ``locations``."""

    spark: SparkSession
    root: str
    locations: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the session's shared directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def location(self, name: str) -> str:
        """Return the storage path of a table."""
        return self.locations.get(name, f"{self.root}/{name}")

    def table(self, name: str) -> Table:
        """Return an unpartitioned table, such as a report."""
        return Table(self.spark, self.location(name))

    def dated_table(
        self, name: str, column: str = "time_interval"
    ) -> DatePartitionedTable:
        """Return a table partitioned by the date of ``column``."""
        return DatePartitionedTable(self.spark, self.location(name), column)

    def tables(self) -> list[Table]:
        """List all existing tables."""
        root_tables = {
            entry.partition("/")[0]
            for entry in Folder(self.spark, self.root).names("*/_commits")
        }
        return [
            table
            for table in map(self.table, sorted({*root_tables, *self.locations}))
            if table.exists()
        ]

    @property
    def prices(self) -> DatePartitionedTable:
        """The full price history. Loads are append-only."""
        return self.dated_table("prices")

    @property
    def published(self) -> Table:
        """The enriched prices, with display names as column headers."""
        return self.table("published")

    @property
    def unmatched(self) -> Table:
        """The resource names in the published table that lack a label."""
        return self.table("unmatched_resources")

    @property
    def metadata(self) -> Table:
        """Timestamps and counts from the latest job runs."""
        return self.table("metadata")

    def stamp(self, values: Mapping[str, Column]) -> None:
        """Upsert values by label into the metadata table, creating it if it does not exist."""
        metadata = self.metadata.ensure(METADATA_SCHEMA)
        # The table has only one row per label, so coalesce to one partition to avoid shuffles in the upsert.
        metadata.replace(upsert_metadata(metadata.read().coalesce(1), values))
