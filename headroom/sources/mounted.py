"""Read and write large numbers of small files on a file system mounted on every executor.

Spark's built-in writer commits each file on the driver, and its reader lists all files there.
Hadoop may also spawn a process per local file to set or read permissions. To avoid this overhead,
tasks open the files directly.
"""

import os
import uuid
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

_BATCH_BYTES = 4 << 20
_ENTRIES_PER_TASK = 2000


def write_lines(lines: DataFrame, root: str, sort_columns: Sequence[str]) -> None:
    """Write each ``line`` to its ``file``, a path relative to ``root``. ``root`` must not exist.

    Each file is written to a temporary path and renamed once complete, so tasks can safely fail or run twice.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["file"].to_pylist(), batch["line"].to_pylist())
        )
        for file, file_rows in groupby(rows, itemgetter(0)):
            target_path = Path(root, file)
            target_path.parent.mkdir(parents=True, exist_ok=True)
            temp_path = target_path.with_name(f".{uuid.uuid4().hex}")
            with temp_path.open("xb") as output:
                output.writelines(line + b"\n" for _, line in file_rows)
            temp_path.replace(target_path)
        yield from ()

    Path(root).mkdir(parents=True)
    sorted_lines = lines.repartition("file").sortWithinPartitions("file", *sort_columns)
    sorted_lines.select("file", col("line").cast("binary")).mapInArrow(
        write_partition, "file string"
    ).collect()


def read_documents(
    spark: SparkSession, root: str, prefixes: tuple[str, ...]
) -> DataFrame:
    """Return the ``path`` and full text (``value``) of each file under ``root`` whose name has one of ``prefixes``.

    The driver lists only the top level of ``root``. Hidden folders are skipped, as in Spark's readers.
    """

    def iter_matching_files(path: Path) -> Iterator[Path]:
        if not path.is_dir():
            yield from [path] if path.name.startswith(prefixes) else []
        elif not path.name.startswith((".", "_")):
            for child in path.iterdir():
                yield from iter_matching_files(child)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = (name for batch in batches for name in batch["name"].to_pylist())
        documents, n_bytes = [], 0
        for file in (
            file for name in names for file in iter_matching_files(Path(root, name))
        ):
            documents.append({"path": str(file), "value": file.read_bytes()})
            n_bytes += len(documents[-1]["value"])
            if n_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(documents)
                documents, n_bytes = [], 0
        if documents:
            yield pa.RecordBatch.from_pylist(documents)

    entries = pa.table({"name": pa.array(os.listdir(root), pa.string())})
    n_tasks = max(
        spark.sparkContext.defaultParallelism, len(entries) // _ENTRIES_PER_TASK
    )
    files = (
        spark.createDataFrame(entries)
        .repartition(n_tasks)
        .mapInArrow(read_partition, "path string, value binary")
    )
    return files.withColumn("value", col("value").cast("string"))
