"""Vectorized NumPy helpers for processing batches of text within a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# An odd multiplier with well-distributed bits: 2 ** 64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

# Blocks are sized so that the arrays derived from them fit in the CPU cache.
_BLOCK_BYTES = 512 * 1024
_BLOCK_ROWS = 2048


class TextBlock(NamedTuple):
    """A batch's ``text`` column as a contiguous byte buffer, with one space after each text."""

    rows: pa.RecordBatch | pa.Table
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch | pa.Table) -> "TextBlock":
        lengths = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        ends = np.cumsum(lengths + 1) - 1
        # Pad the buffer so that an 8-byte read from any offset in a text stays in bounds.
        data = np.frombuffer(
            b" ".join([*batch["text"].to_pylist(), b" " * 8]), np.uint8
        )
        return cls(batch, data, ends - lengths, ends)

    def row_at(self, offsets: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, offsets, side="right") - 1

    def doc_ids(self, row_indices: np.ndarray) -> np.ndarray:
        return self.rows["doc_id"].to_numpy()[row_indices]


def slices(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``target_bytes`` of ``text`` each."""
    for batch in batches:
        slice_ids = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // target_bytes
        )
        starts = find_run_starts(slice_ids, np.arange(len(batch)) // _BLOCK_ROWS)
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def iter_text_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[TextBlock]:
    return map(TextBlock.of, slices(batches, _BLOCK_BYTES))


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive entries that are equal in all ``keys``."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_run_start)


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of the runs of equal ``keys``."""
    starts = find_run_starts(*keys)
    return starts, np.diff(starts, append=len(keys[0]))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    return np.arange(counts.sum()) + np.repeat(
        starts - (np.cumsum(counts) - counts), counts
    )


def parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return each element's range index, for concatenated ranges with lengths ``counts``."""
    return np.repeat(np.arange(len(counts)), counts)


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(counts)).astype(np.int32), values
    )


def flatten_list_column(batch: pa.RecordBatch | pa.Table, column: str) -> np.ndarray:
    """Flatten a list column into a single NumPy array."""
    return np.asarray(pc.list_flatten(batch[column]))


def list_lengths(batch: pa.RecordBatch | pa.Table, column: str) -> np.ndarray:
    return pc.list_value_length(batch[column]).fill_null(0).to_numpy()


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view of the eight bytes at each offset as a little-endian uint64."""
    return np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64) + GOLDEN_GAMMA
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def hash_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each slice of ``data``. Slices must be non-empty."""
    word_counts = (lengths + 7) // 8
    ends = np.cumsum(word_counts)
    offsets = 8 * concat_ranges(0, word_counts)
    values = sliding_uint64_view(data)[np.repeat(starts, word_counts) + offsets]
    values[ends - 1] <<= (8 * (-lengths % 8)).astype(np.uint64)
    hashes = mix64(values + offsets.astype(np.uint64) * GOLDEN_GAMMA)
    return (
        np.add.reduceat(hashes, ends - word_counts)
        + lengths.astype(np.uint64) * GOLDEN_GAMMA
    )
