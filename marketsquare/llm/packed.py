"""Vectorised helpers that represent text batches as flat NumPy arrays to process thousands of documents per call."""

import ctypes
import gc
import platform
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small enough for the arrays derived from one slice to fit in the CPU cache.
SLICE_BYTES = 1 << 18
# Added to each row's size to bound the row count of slices with very short texts.
_ROW_OVERHEAD_BYTES = 64


class WordRanges(NamedTuple):
    """Byte ranges of the words in ``data``. Text i contains words ``offsets[i]`` to ``offsets[i + 1]`` (exclusive)."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def slice_bounds(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return (start, end) bounds of slices whose total size is at most ``limit`` plus the size of their last item."""
    starts = np.flatnonzero(
        is_run_start(lengths_to_offsets(sizes)[:-1] // limit)
    ).tolist()
    return zip(starts, [*starts[1:], len(sizes)])


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch],
    columns: Iterable[str] = ("text",),
    limit: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``limit`` bytes of text. A text exceeding the limit is never split."""
    for batch in batches:
        for start, end in slice_bounds(
            _ROW_OVERHEAD_BYTES + sum(byte_lengths(batch[name]) for name in columns),
            limit,
        ):
            yield batch.slice(start, end - start)


def release_memory() -> None:
    """Return freed memory to the OS. Spark reuses workers, which would otherwise stay at their peak memory usage."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the length of each text in bytes, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their start offsets, followed by the final end offset."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flat_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like ``flat_bytes``, but with one element per Unicode code point."""
    code_points = np.frombuffer(
        flat_bytes(texts)[0].tobytes().decode().encode("utf-32-le"), "<i4"
    )
    return code_points, lengths_to_offsets(
        pc.utf8_length(texts).fill_null(0).to_numpy()
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of ``flat_bytes``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Extract ranges of ``data`` as an Arrow binary array. The ranges may overlap."""
    return to_binary_array(
        data[concat_ranges(starts, ends - starts)], lengths_to_offsets(ends - starts)
    )


def to_list_array(
    values: np.ndarray | pa.Array,
    offsets: np.ndarray,
    null_mask: pa.Array | None = None,
) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), values, mask=null_mask
    )


def flatten_structs(lists: pa.Array) -> tuple[np.ndarray, ...]:
    """Flatten lists of integer structs into an array of parent row indices, followed by one array per field."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return offsets_to_parent_indices(lengths_to_offsets(lengths)), *(
        field.to_numpy().astype(np.int64) for field in lists.flatten().flatten()
    )


def split_words(texts: pa.Array) -> WordRanges:
    """Split texts on ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage return."""
    data, offsets = flat_bytes(texts)
    is_word_byte = (data != 32) & ((data < 9) | (data > 13))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    return WordRanges(
        data,
        starts,
        np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1,
        np.searchsorted(starts, offsets),
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent item for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any column."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any of the ranges."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.subtract.at(deltas, ends, np.int32(1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0
