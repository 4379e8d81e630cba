"""Spark session setup, the shared scratch directory, and intermediate results that survive executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from typing import Any
from urllib.parse import urlparse

from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"

# Spark's defaults are tuned for a cluster. In local mode they shuffle into hundreds of partitions, read
# an input of a few megabytes on a single core, and launch a job just to list a few dozen directories.
LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.files.openCostInBytes": "128k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
}

# Spark sizes tasks by compressed bytes. Price data expands about 20x during a sort, so at the default
# partition sizes one task would hold gigabytes.
SMALL_TASK_SETTINGS = {
    SPLIT_SETTING: "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "24m",
}

_package_upload_lock = threading.Lock()


def get_local_session(
    cores: int | str = "*", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local session. On a cluster, use the session that ``spark-submit`` provides."""
    defaults = {
        "spark.driver.memory": "8g",
        "spark.buffer.pageSize": "2m",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("headroom")
    return builder.config(
        map={**defaults, **LOCAL_SETTINGS, **(settings or {})}
    ).getOrCreate()


def apply_local_defaults(spark: SparkSession) -> None:
    """Apply ``LOCAL_SETTINGS`` if the session is local, without overriding user settings."""
    if spark.sparkContext.master.startswith("local"):
        for key, value in LOCAL_SETTINGS.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Apply ``SMALL_TASK_SETTINGS`` within a ``with`` block, without overriding user settings."""
    unset_keys = [
        key for key in SMALL_TASK_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, SMALL_TASK_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors so Python workers can import it without installing it."""
    package_dir = Path(__file__).parent
    archive = Path(
        SparkFiles.getRootDirectory(), "outgoing", f"{package_dir.name}-modules.zip"
    )
    with _package_upload_lock:
        if archive.exists() or not package_dir.is_dir():
            return
        archive.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(archive, "w", strict_timestamps=False) as zip_file:
            for module in package_dir.rglob("*.py"):
                zip_file.write(module, module.relative_to(package_dir.parent))
        spark.sparkContext.addPyFile(str(archive))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``, which all executors can access.

    A local session without the setting uses a temporary directory that is deleted when Python exits.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if current_dir is None or (
        configured_dir and urlparse(configured_dir).path.rstrip("/") not in current_dir
    ):
        root = configured_dir or _get_temp_dir(sc.master)
        sc.setCheckpointDir(root)
    return sc.getCheckpointDir()


def _get_temp_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="headroom-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def write_scratch_table(df: DataFrame, prefix: str) -> tuple[DataFrame, int]:
    """Write ``df`` as Parquet to the shared directory and return a scan of the output with its row count.

    Unlike a checkpoint, the scan supports column pruning and gives Catalyst a fresh size estimate.
    """
    path = new_scratch_path(df.sparkSession, prefix)
    observation = Observation()
    df.observe(observation, count("*").alias("n")).write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), observation.get["n"]


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared directory and truncate its lineage."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Checkpoint ``df`` and compute the aggregate ``metric`` in the same pass."""
    observation = Observation()
    checkpointed = checkpoint(df.observe(observation, metric.alias("measure")))
    return checkpointed, observation.get["measure"]


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` within a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
