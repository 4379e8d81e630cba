"""Apply functions to full texts in size-limited Arrow chunks to bound task memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from headroom.operators.columns import named
from headroom.runtime import distribute_package

Batches = Iterator[pa.RecordBatch]

CHUNK_BYTES = 2 << 20


def to_valid_utf8(name: str) -> Column:
    """Convert a column to valid UTF-8, replacing each invalid sequence with U+FFFD."""
    return make_valid_utf8(named(name).cast("string"))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Distribute this package to the executors and apply ``func`` with ``mapInArrow``."""
    distribute_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into contiguous slices whose total size is at most ``limit`` plus the size of their last item."""
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(sizes)]))


def iter_text_chunks(
    batches: Batches, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[pa.Array, pa.RecordBatch]]:
    """Split batches by the byte size of the first column; yield that column (nulls as "") and the chunk."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch.column(0)).fill_null(0).to_numpy(), chunk_bytes
        ):
            chunk = batch[row_slice]
            texts = chunk.column(0)
            yield (texts.fill_null("") if texts.null_count else texts), chunk
        # Workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Iterable],
    schema: str,
    text: str,
    keep: Sequence[str],
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to the ``text`` column and return the ``keep`` columns followed by its results.

    ``func`` takes a non-empty array of full texts, with nulls replaced by "", and returns one
    sequence per field of ``schema``. A result column replaces a ``keep`` column of the same name;
    other columns are never read, regardless of name. No shuffle is required.
    """
    result_schema = StructType.fromDDL(schema)
    arrow_types = to_arrow_schema(result_schema).types
    passthrough_cols = [
        name for name in keep if name.lower() not in result_schema.names
    ]
    input_cols = [text, *(name for name in passthrough_cols if name != text)]
    input_df = df.select(to_valid_utf8(text).alias(text), *map(named, input_cols[1:]))
    output_schema = StructType(
        [
            *(input_df.schema[input_cols.index(name)] for name in passthrough_cols),
            *result_schema,
        ]
    )

    def process_batches(batches: Batches) -> Batches:
        for texts, chunk in iter_text_chunks(batches, chunk_bytes):
            passthrough_arrays = [
                chunk.column(input_cols.index(name)) for name in passthrough_cols
            ]
            result_arrays = [
                pa.array(values, dtype)
                for values, dtype in zip(func(texts), arrow_types, strict=True)
            ]
            yield pa.record_batch(
                [*passthrough_arrays, *result_arrays], names=output_schema.names
            )

    return map_batches(
        input_df.toDF(*(f"input_{index}" for index in range(len(input_cols)))),
        process_batches,
        output_schema,
    )


def map_each_text(
    df: DataFrame,
    func: Callable[[str], tuple],
    schema: str,
    text: str,
    keep: Sequence[str],
) -> DataFrame:
    """Like ``map_texts``, but ``func`` takes a single text and returns a tuple matching ``schema``."""
    return map_texts(
        df, lambda texts: zip(*map(func, texts.to_pylist())), schema, text, keep
    )


def apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame, list[str]], DataFrame]
) -> DataFrame:
    """Filter or rewrite documents with ``transform(df, keep)``, preserving the original columns.

    All columns except ``text`` are temporarily renamed to avoid collisions with the transform's results.
    """
    temp_names = [
        name if name == "text" else f"_carried_{index}"
        for index, name in enumerate(docs.columns)
    ]
    return (
        transform(docs.toDF(*temp_names), temp_names)
        .select(*temp_names)
        .toDF(*docs.columns)
    )
