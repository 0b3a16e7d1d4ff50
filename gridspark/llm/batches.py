"""Helpers for running NumPy and Arrow code over a DataFrame in size-bounded batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextvars import Context
from functools import lru_cache
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridspark.llm.arrays import chunk_rows, offsets_and_bytes
from gridspark.llm.frames import other_columns
from gridspark.storage import files
from gridspark.storage.scratch import scratch_folder

SLICE_BYTES = 512 * 1024

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"

Batches = Iterable[pa.RecordBatch]


def utf8_text(column: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def with_arrow_columns(
    df: DataFrame,
    input_col: Column,
    compute: Callable[[pa.Array], Sequence],
    schema_ddl: str,
    slice_size: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in `schema_ddl` by applying `compute` to slices of a string or array column.

    Only `input_col` is sent to Python. Each value is computed once, regardless of later filters.
    """
    _configure_session(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    @F.arrow_udf(schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for chunk in _chunk_slices(values, slice_size):
                yield _to_record_batch(
                    compute(values[chunk]), arrow_schema
                ).to_struct_array()
        release_memory()

    return df.select(
        *other_columns(df, schema.names), F.inline(F.array(compute_udf(input_col)))
    )


def map_batches(
    df: DataFrame, transform: Callable[[Batches], Iterable[Sequence]], schema_ddl: str
) -> DataFrame:
    """Run `mapInArrow` with a function that yields one array or list per column in `schema_ddl`."""
    _configure_session(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Batches) -> Batches:
        yield from (
            _to_record_batch(arrays, arrow_schema) for arrays in transform(batches)
        )
        release_memory()

    return df.mapInArrow(map_partition, schema)


def release_memory() -> None:
    """Return unused memory to the OS, so reused Python workers do not retain their peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def broadcast(df: DataFrame, value: object) -> Broadcast:
    """Broadcast a model of bounded size to the executors that will process `df`."""
    return df.sparkSession.sparkContext.broadcast(value)


def slice_batches(
    batches: Batches, column: str = "text", size: int = SLICE_BYTES
) -> Batches:
    """Split batches into slices with about `size` bytes or elements in `column`."""
    for batch in batches:
        for chunk in _chunk_slices(batch[column], size):
            yield batch[chunk]


def iter_rows(batches: Batches, column: str = "text") -> Iterator[tuple]:
    """Yield rows as tuples, converting one slice (sized by `column`) at a time."""
    for batch in slice_batches(batches, column):
        yield from zip(*(values.to_pylist() for values in batch.columns))


def rows_to_column_batches(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Transpose rows into columnar batches of a few megabytes for `map_batches`."""
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += 256 + sum(
            len(value) for value in row if isinstance(value, bytes)
        )
        if buffer_bytes > 4 * SLICE_BYTES:
            yield list(zip(*buffer))
            buffer, buffer_bytes = [], 0
    if buffer:
        yield list(zip(*buffer))


def iter_sorted_groups(
    batches: Batches, key_columns: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Group consecutive rows by integer `key_columns`. The caller must bound the group size.

    For many small groups this is far cheaper than `applyInArrow`, which sends each separately.
    """
    current_key, chunks = None, []
    for batch in batches:
        keys = np.column_stack([batch[name].to_numpy() for name in key_columns])
        starts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1)][
            : len(keys)
        ]
        for start, stop in zip(starts, [*starts[1:], len(keys)]):
            if chunks and tuple(keys[start]) != current_key:
                yield current_key, pa.concat_batches(chunks)
                chunks = []
            current_key = tuple(keys[start])
            chunks.append(batch[start:stop])
    if chunks:
        yield current_key, pa.concat_batches(chunks)


def _chunk_slices(values: pa.Array, size: int) -> Iterator[slice]:
    if pa.types.is_list(values.type):
        return chunk_rows(values.offsets.to_numpy().astype(np.int64), size)
    return chunk_rows(offsets_and_bytes(values)[0], size)


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _configure_session(spark: SparkSession) -> None:
    # Spark's default limit is 64 MB, and each task holds several off-heap copies of a batch.
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    _ship_library(spark.sparkContext)


@lru_cache(maxsize=1)
def _ship_library(sc: SparkContext) -> None:
    """Distribute this library so Python workers can import it without installing it."""
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        # Imported from an archive, which `spark-submit --py-files` already distributes.
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    spark = SparkSession.active()
    # Executors that start later also need the archive, so write it outside any scratch scope.
    path = f"{Context().run(scratch_folder, spark, 'library')}/{uuid4().hex}.zip"
    files.write_bytes_atomic(spark, path, buffer.getvalue())
    sc.addPyFile(files.qualify_path(spark, path))
