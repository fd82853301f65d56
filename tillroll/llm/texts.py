"""Utilities for processing text with NumPy in Spark tasks, in slices of a few megabytes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of any characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE_BYTE = 0x20

SLICE_BYTES = 2 << 20

_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def as_text(column: Column | str) -> Column:
    """Cast the column to string, replacing invalid UTF-8 sequences with U+FFFD."""
    column = F.col(column) if isinstance(column, str) else column
    return F.make_valid_utf8(column.cast("string"))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totaling at most ``max_size``; an oversized item gets its own."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1, np.searchsorted(offsets, offsets[start] + max_size, "right") - 1
        )
        yield slice(start, int(end))
        start = int(end)


def get_value_sizes(values: pa.Array) -> np.ndarray:
    """Return each text's byte length or each list's length; structs use their first field."""
    if pa.types.is_struct(values.type):
        return get_value_sizes(values.field(0))
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy()


def sliced_udf(
    transform_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
    slice_size: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF whose working memory is independent of Spark's batch size.

    ``transform_factory`` runs once per task and returns the function to apply to each slice.
    """
    # Short values also need working memory, so add a fixed overhead to each value's size.
    overhead = slice_size // 4096

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = transform_factory()
        for batch in batches:
            for row_slice in slice_by_size(
                get_value_sizes(batch) + overhead, slice_size
            ):
                yield transform(batch[row_slice])
        # Python workers are reused across tasks, so release memory before going idle.
        pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    return F.arrow_udf(process_batches, return_type).asNondeterministic()


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from a data buffer and offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_padded_matrix(
    symbols: np.ndarray, offsets: np.ndarray, width: int, pad_value: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text to whole rows of ``width`` and return the matrix and the texts' row offsets."""
    sizes = np.diff(offsets)
    row_counts = -(-sizes // width)
    run_lengths = np.column_stack([sizes, row_counts * width - sizes]).ravel()
    data_mask = np.repeat(np.tile([True, False], len(sizes)), run_lengths)
    padded = np.full(len(data_mask), pad_value, symbols.dtype)
    padded[data_mask] = symbols
    return padded.reshape(-1, width), sizes_to_offsets(row_counts)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values with the SplitMix64 finalizer to distribute them uniformly."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def chained(head: np.ndarray, tail: np.ndarray) -> np.ndarray:
    """Combine the hashes of a sequence's head and tail into a single hash."""
    return splitmix64(head * np.uint64(0x9E3779B97F4A7C15) + tail)


class WordBuffer:
    """A contiguous buffer of the words in several texts, each followed by one space.

    Word ``i`` is ``data[offsets[i]:offsets[i + 1] - 1]`` and starts at ``origins[i]`` in the input
    bytes. Text ``t`` spans words ``bounds[t]`` to ``bounds[t + 1]`` (exclusive).
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        data = np.insert(data, offsets[1:], SPACE_BYTE)
        is_space = (data == SPACE_BYTE) | (data - np.uint8(0x09) <= 0x0D - 0x09)
        prev_is_space = np.roll(is_space, 1)
        starts = np.flatnonzero(prev_is_space & ~is_space)
        self.data = np.where(is_space, np.uint8(SPACE_BYTE), data)[
            ~(is_space & prev_is_space)
        ]
        self.offsets = np.concatenate(
            [[0], np.flatnonzero(self.data == SPACE_BYTE) + 1]
        )
        self.bounds = np.searchsorted(starts, offsets + np.arange(len(offsets)))
        self.counts = np.diff(self.bounds)
        self.text_numbers = parent_indices(self.counts)
        self.origins = starts - self.text_numbers

    def hashes(self) -> np.ndarray:
        """Return a fast hash of each word's length and first and last 8 bytes; it may collide."""
        starts = self.offsets[:-1]
        sizes = np.diff(self.offsets) - 1
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        masks = _BYTE_MASKS[np.minimum(sizes, 8)]
        head = uint64_view[starts] & masks
        tail = uint64_view[starts + np.maximum(sizes - 8, 0)] & masks
        return chained(head, tail + sizes.astype(np.uint64))
