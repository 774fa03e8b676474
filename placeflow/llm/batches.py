"""Run vectorized code over a DataFrame in Arrow batches of bounded size."""

import sys
from collections.abc import Callable, Iterator
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame

Batches = Iterator[pa.RecordBatch]

# Small enough for the arrays built from one batch of text to fit in the CPU cache.
BATCH_BYTES = 1 << 20


def pickle_by_value[Work: Callable](work: Work) -> Work:
    """Register this subpackage to be pickled by value, so that it does not have to be installed on the workers."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
    return work


def map_batches(
    rows: DataFrame, work: Callable[..., Batches], schema: str, **kwargs
) -> DataFrame:
    """Apply `work(batches, **kwargs)` to each partition."""
    return rows.mapInArrow(
        pickle_by_value(partial(_run_task, partial(work, **kwargs))), schema
    )


def release_memory() -> None:
    """Release unused memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _run_task(work: Callable[[Batches], Batches], batches: Batches) -> Batches:
    yield from work(batches)
    release_memory()


def as_uri(qualified_path: str) -> str:
    """Percent-encode a fully qualified Spark path (including its scheme) to make it a valid URI."""
    return quote(qualified_path, safe=":/@")


def resolve_filesystem(qualified_path: str) -> tuple[FileSystem, str]:
    """Return the file system that workers use to access a shared path, and the path within it."""
    return FileSystem.from_uri(as_uri(qualified_path))


def text_batches(
    batches: Batches, max_bytes: int = BATCH_BYTES, column: str = "text"
) -> Batches:
    """Split batches so that each holds at most `max_bytes` of `column`. A larger value gets its own batch."""
    for batch in batches:
        offsets = sizes_to_offsets(pc.binary_length(batch[column]).to_numpy())
        start = 0
        while start < len(batch):
            end = max(
                start + 1,
                np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1,
            )
            yield batch.slice(start, end - start)
            start = end


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offsets of consecutive groups with the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + size) into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def list_array_to_matrix(list_array: pa.Array, width: int) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(-1, width)
