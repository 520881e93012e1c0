"""Executor-side helpers for processing Arrow batches in chunks whose size is independent of the batch size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

MAX_SLICE_BYTES = 1 << 19


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast text to binary, treating null as empty. Tasks receive bytes so malformed UTF-8 cannot fail them."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(column.cast("string"), lit("")).cast("binary")


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield row slices with a total size of at most ``max_size``. An oversized row gets its own slice."""
    end_offsets = np.cumsum(np.maximum(sizes, 1), dtype=np.int64)
    start = 0
    while start < len(end_offsets):
        start_offset = end_offsets[start - 1] if start else 0
        stop = max(
            start + 1,
            int(np.searchsorted(end_offsets, start_offset + max_size, "right")),
        )
        yield slice(start, stop)
        start = stop


def slice_texts_by_bytes(
    texts: pa.Array, max_bytes: int = MAX_SLICE_BYTES
) -> Iterator[slice]:
    """Yield slices of about ``max_bytes`` bytes, without splitting any text."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), max_bytes)


def apply_text_udf(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to chunks of a text column in an Arrow UDF. No other column leaves the JVM."""

    @arrow_udf(return_type)
    def text_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in slice_texts_by_bytes(texts)]
        )

    return text_udf(to_utf8_bytes(text))


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and their boundary offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at ``offsets`` into a binary array, without copying it."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def mark_group_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start
