"""Numpy and Arrow helpers for the work inside a task. Ragged data is a flat array with offsets."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_SLICE_BYTES = 2**22


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, with the finaliser of the SplitMix64 generator."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each ordered pair of values."""
    return mix64(mix64(~left) + right)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Where consecutive items of these lengths start, followed by their total."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(np.asarray(lengths, np.int64), out=offsets[1:])
    return offsets


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Every index of the given ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def split_ranges(
    starts: np.ndarray, lengths: np.ndarray, longest: int
) -> tuple[np.ndarray, np.ndarray]:
    """The same ranges, cut into parts of at most `longest`."""
    parts = -(-lengths // longest)
    skipped = expand_ranges(np.zeros_like(parts), parts) * longest
    return np.repeat(starts, parts) + skipped, np.minimum(
        np.repeat(lengths, parts) - skipped, longest
    )


def changes(*columns: np.ndarray) -> np.ndarray:
    """Marks the first row, and each row that differs from the one before it in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def find_runs(is_first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the runs whose first rows are marked."""
    starts = np.flatnonzero(is_first)
    return starts, np.diff(starts, append=len(is_first))


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each item's values; 0 for an item without any."""
    sums = np.zeros(len(offsets) - 1)
    filled = np.flatnonzero(np.diff(offsets))
    sums[filled] = np.add.reduceat(values, offsets[filled], dtype=np.float64)
    return sums


def get_binary_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of a string or binary array without nulls. The bytes are not copied."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    is_large = strings.type in (pa.large_string(), pa.large_binary())
    offsets = np.frombuffer(
        offsets, np.int64 if is_large else np.int32, strings.offset + len(strings) + 1
    )
    offsets = offsets[strings.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """One binary value for each item, holding the bytes of its values."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets).cast(pa.int32()), values)


def flatten_list_array(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers and offsets of a list array. A null list is empty."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def row_ranges(offsets: np.ndarray, size: int = _SLICE_BYTES) -> Iterator[slice]:
    """Consecutive ranges of items that hold about `size` values each."""
    starts, lengths = find_runs(changes(offsets[:-1] // size))
    return (
        slice(start, start + length)
        for start, length in zip(starts.tolist(), lengths.tolist())
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], size: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `size` bytes of `text`, which bounds a task's working memory."""
    for batch in batches:
        for rows in row_ranges(get_binary_buffers(batch["text"])[1], size):
            yield batch[rows]


@dataclass(frozen=True)
class Words:
    """The words of some texts: maximal runs of bytes other than space, tab, line and page breaks."""

    values: pa.Array
    offsets: np.ndarray
    byte_starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """`offsets` say which words belong to each text, and `byte_starts` where a word starts in its text."""
        data, text_offsets = get_binary_buffers(texts)
        inside = (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
        is_edge = np.append(changes(inside), True)
        is_edge[text_offsets] = True
        edges = np.flatnonzero(is_edge)
        is_word = inside[edges[:-1]]
        starts = edges[:-1][is_word]
        lengths = np.diff(edges)[is_word]
        offsets = np.searchsorted(starts, text_offsets)
        starts -= np.repeat(text_offsets[:-1], np.diff(offsets))
        return cls(
            binary_array(data[inside], lengths_to_offsets(lengths)), offsets, starts
        )
