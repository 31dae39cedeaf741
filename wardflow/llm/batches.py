"""Helpers for running NumPy and Arrow code inside Spark tasks on size-bounded slices of rows."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.types import StructType

from wardflow.functions.columns import ColumnOrName, as_column
from wardflow.session import resolve_output_dir
from wardflow.sources.files import Folder

# Vectorized code needs tens of bytes of working memory per character or token in a slice.
SLICE_ITEMS = 1 << 20

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# A batch includes the row that crosses this limit, so leave headroom to fit a 4 MiB buffer.
_MAX_BATCH_BYTES = 4_000_000


def whole_text(column: ColumnOrName) -> Column:
    """Cast ``column`` to a valid UTF-8 string, replacing null with an empty string."""
    return make_valid_utf8(coalesce(as_column(column).cast("string"), lit("")))


def map_slices(
    column: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_items: int = SLICE_ITEMS,
) -> Column:
    """Apply ``func`` to slices of a string, binary or array column. ``func`` must return one value per row.

    Each slice holds up to ``slice_items`` bytes or elements, or a single oversized row. Each resulting column
    needs its own Python worker in every task, so combine multiple inputs into one array.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start, stop in spans(get_offsets(batch), slice_items):
                yield func(batch[start:stop])
            _release_unused_memory()

    prepare_workers()
    return arrow_udf(apply, return_type)(column)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``func`` via ``mapInArrow`` with Wardflow available on the workers, then release unused memory."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        _release_unused_memory()

    prepare_workers()
    return df.mapInArrow(apply, schema)


def _release_unused_memory() -> None:
    """Release unused Arrow memory. Workers are reused across tasks and would otherwise retain their peak allocation."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def prepare_workers() -> None:
    """Configure the active session to run this library in its Python workers.

    Ships Wardflow to the workers whether or not it is installed there. Also lowers the Arrow batch size unless the
    session sets its own limit: each task holds several batches off-heap, and Spark's default is 64 MB per batch.
    """
    spark = SparkSession.active()
    _ship_package_once(spark.sparkContext)
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, _MAX_BATCH_BYTES)


@lru_cache(maxsize=1)
def _ship_package_once(context: SparkContext) -> None:
    package_dir = Path(__file__).parents[1]
    zip_buffer = io.BytesIO()
    if not package_dir.is_dir():
        # The package was imported from an archive, so it was already submitted with the application.
        return
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as zip_file:
        for source_path in sorted(package_dir.rglob("*.py")):
            zip_file.writestr(
                source_path.relative_to(package_dir.parent).as_posix(),
                source_path.read_bytes(),
            )
    spark = SparkSession.active()
    folder = Folder(spark, resolve_output_dir(spark))
    folder.publish_bytes("wardflow-workers.zip", zip_buffer.getvalue())
    context.addPyFile(f"{folder.path}/wardflow-workers.zip")


def get_offsets(array: pa.Array) -> np.ndarray:
    """Return the zero-based start offset of each string, binary or list value, followed by the final end offset."""
    buffer_offsets = _get_buffer_offsets(array)
    return (buffer_offsets - buffer_offsets[0]).astype(np.int64)


def _get_buffer_offsets(array: pa.Array) -> np.ndarray:
    if not len(array):
        return np.zeros(1, np.int64)
    is_large_type = array.type in (
        pa.large_string(),
        pa.large_binary(),
    ) or pa.types.is_large_list(array.type)
    return np.frombuffer(
        array.buffers()[1],
        np.int64 if is_large_type else np.int32,
        array.offset + len(array) + 1,
    )[array.offset :]


def get_flat_bytes(array: pa.Array) -> np.ndarray:
    """Return a zero-copy view of the concatenated bytes of a string or binary array."""
    buffer_offsets = _get_buffer_offsets(array)
    return np.frombuffer(array.buffers()[2] or b"", np.uint8)[
        buffer_offsets[0] : buffer_offsets[-1]
    ]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the bytes of ``values``, split at the given element ``offsets``."""
    byte_offsets = pa.array(offsets.astype(np.int64) * values.itemsize, pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to cumulative offsets starting at zero."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def spans(offsets: np.ndarray, max_items: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive ``(start, stop)`` row ranges holding at most ``max_items`` items, or a single oversized row."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_items, "right")) - 1,
        )
        yield start, stop
        start = stop


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
