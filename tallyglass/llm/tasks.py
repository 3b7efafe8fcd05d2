"""Helpers for running this package's NumPy and Arrow code in Spark tasks with bounded memory."""

import gc
import io
import uuid
import zipfile
from collections.abc import Callable, Hashable, Iterator
from functools import lru_cache
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import tallyglass
from tallyglass.functions.columns import named
from tallyglass.session import generate_output_path
from tallyglass.sources.files import Folder

Batches = Iterator[pa.RecordBatch]
Built = TypeVar("Built")

# Bytes of text, or list elements, processed at a time in Python, regardless of Spark's batch size.
SLICE_SIZE = 4 * 2**20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_worker_cache = {}


def text_or_empty(name: str) -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(named(name)), F.lit(""))


def row_as_struct(rows: DataFrame) -> Column:
    """Pack all columns into a struct so their names cannot collide with temporary columns."""
    return F.struct([named(name) for name in rows.columns])


def use_all_cores(rows: DataFrame) -> DataFrame:
    """Repartition a small DataFrame with few input files across all cores; leave others as is."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    size = int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    should_repartition = (
        SLICE_SIZE // 8 < size < cores * SLICE_SIZE and len(rows.inputFiles()) < cores
    )
    return rows.repartition(cores) if should_repartition else rows


def with_computed_column(
    rows: DataFrame,
    name: str,
    func: Callable[[pa.Array], pa.Array],
    source: Column,
    kind: str,
) -> DataFrame:
    """Add or replace a column of type ``kind`` by applying ``func`` to slices of ``source``."""
    _configure_batch_size(rows.sparkSession)

    def compute(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(values[row_slice]) for row_slice in slices(values)]
        )

    return rows.withColumn(name, F.arrow_udf(compute, kind)(source))


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``mapInArrow`` after configuring the batch size and shipping this package."""
    _configure_batch_size(rows.sparkSession)
    return rows.mapInArrow(func, schema)


def get_worker_cached(factory: Callable[..., Built], *args: Hashable) -> Built:
    """Return ``factory(*args)``, cached across tasks on the Python worker.

    All operators share a single-entry cache, so memory use does not accumulate along a pipeline.
    """
    if (value := _worker_cache.get((factory, args))) is None:
        _worker_cache.clear()
        gc.collect()
        pa.default_memory_pool().release_unused()
        value = _worker_cache[factory, args] = factory(*args)
    return value


def coalesce_batches(batches: Batches, rows: int) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of approximately ``rows`` rows."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def sliced(batches: Batches, column: str) -> Batches:
    """Split each batch using the :func:`slices` of ``column``."""
    return (
        batch[row_slice] for batch in batches for row_slice in slices(batch[column])
    )


def slices(values: pa.Array) -> list[slice]:
    """Split texts or lists into slices that exceed ``SLICE_SIZE`` by at most their last value."""
    if pa.types.is_primitive(values.type):
        return [slice(0, len(values))]
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    starts = offsets(length_func(values).fill_null(0).to_numpy())[:-1]
    bounds = [
        0,
        *(np.flatnonzero(np.diff(starts // SLICE_SIZE)) + 1).tolist(),
        len(values),
    ]
    return [slice(start, stop) for start, stop in zip(bounds, bounds[1:])]


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def list_sizes(lists: pa.ListArray) -> np.ndarray:
    """Return the length of each list, treating null lists as empty."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def as_lists(values: pa.Array | np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Group consecutive values into lists of the given sizes."""
    return pa.ListArray.from_arrays(pa.array(offsets(sizes), pa.int32()), values)


def as_matrix(lists: pa.ListArray, width: int | None = None) -> np.ndarray:
    """Convert numeric lists to matrix rows, truncated or zero-padded to the same width."""
    sizes = list_sizes(lists)
    values = lists.flatten().to_numpy()
    max_width = max(sizes.max(initial=0), width or 0)
    matrix = np.zeros((len(lists), max_width), values.dtype)
    matrix[np.arange(max_width) < sizes[:, None]] = values
    return matrix[:, :width]


def as_binary(content: np.ndarray, byte_offsets: np.ndarray) -> pa.BinaryArray:
    """Split an array's bytes into binary strings at the given byte offsets."""
    buffers = map(
        pa.py_buffer, [byte_offsets.astype(np.int32), np.ascontiguousarray(content)]
    )
    return pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, [None, *buffers])


def binary_values(strings: pa.Array, dtype: np.dtype | str) -> np.ndarray:
    """Concatenate binary strings and decode them as a flat array of ``dtype``."""
    return np.frombuffer(b"".join(strings.to_numpy(zero_copy_only=False)), dtype)


def _configure_batch_size(spark: SparkSession) -> None:
    """Set the batch size to one slice if unset (Spark's default is 16), and ship the package."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, SLICE_SIZE)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, even if not installed on the executors."""
    shipped = _get_shipped_packages(spark.sparkContext)
    root = Path(tallyglass.__file__).parent
    # If the package is not a directory, it was imported from an archive passed to --py-files.
    if root in shipped or not root.is_dir():
        return
    content = io.BytesIO()
    with zipfile.ZipFile(
        content, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for source in root.rglob("*.py"):
            archive.write(source, source.relative_to(root.parent))
    path = generate_output_path(spark, "code")
    name = f"{root.name}-{uuid.uuid4().hex}.zip"
    folder = Folder(spark, path)
    folder.publish(name, content.getvalue())
    folder.discard_on_exit()
    spark.sparkContext.addPyFile(f"{path}/{name}")
    shipped.add(root)


@lru_cache(maxsize=1)
def _get_shipped_packages(context: SparkContext) -> set[Path]:
    """Return the packages shipped to this application. The set is empty for a new application."""
    return set()
