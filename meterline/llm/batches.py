"""Helpers for running NumPy kernels over a task's texts in size-bounded slices.

Texts are never split, so task memory scales with the slice size or the longest text.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from meterline.llm.frames import text_or_empty

SLICE_BYTES = 1 << 18
SLICE_ROWS = 1024

Kernel = Callable[[pa.Array], pa.Array]


def slice_by_size(sizes: pa.Array, max_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices totalling at most ``max_size``. An oversized row gets its own slice."""
    offsets = np.concatenate([[0], np.cumsum(sizes.to_numpy(), dtype=np.int64)])
    start = 0
    while start < len(sizes):
        max_stop = int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1
        stop = min(max(max_stop, start + 1), start + SLICE_ROWS)
        yield slice(start, stop)
        start = stop


def slice_texts(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of ``texts`` of roughly ``max_bytes`` each."""
    return slice_by_size(pc.binary_length(texts), max_bytes)


def apply_text_kernel(
    text: Column | str,
    make_kernel: Callable[[], Kernel],
    return_type: pa.DataType,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply a kernel to a text column, treating null as empty. Calls ``make_kernel`` per task."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = make_kernel()
        for texts in batches:
            for rows in slice_texts(texts, max_bytes):
                yield kernel(texts[rows])

    # Mark the UDF nondeterministic, or Spark re-evaluates it for every filter on the column.
    return F.arrow_udf(run, from_arrow_type(return_type)).asNondeterministic()(
        text_or_empty(text)
    )


def concat_utf8(texts: pa.Array, terminator: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a UTF-8 buffer of the texts, each followed by ``terminator``, and n + 1 offsets."""
    sizes = pc.binary_length(texts).to_numpy() + len(terminator)
    data = terminator.join([*texts.cast(pa.large_binary()).to_pylist(), b""])
    return np.frombuffer(data, np.uint8), np.concatenate([[0], np.cumsum(sizes)])


def count_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and their counts. Sorts ``keys`` in place."""
    keys.sort()
    is_first = np.ones(len(keys), bool)
    is_first[1:] = keys[1:] != keys[:-1]
    starts = np.flatnonzero(is_first)
    return keys[starts], np.diff(starts, append=len(keys))
