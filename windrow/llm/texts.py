"""Text batches stored as flat NumPy arrays, for vectorized tokenization and hashing within tasks."""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
# 2^64 divided by the golden ratio, and the two multipliers of the SplitMix64 finalizer.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Per-row overhead added to the text size, so that slices of empty texts are also bounded.
_ROW_BYTES = 128

Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)


@dataclass(frozen=True)
class Texts:
    """Texts concatenated into one byte buffer. Text i is `data[offsets[i]:offsets[i + 1]]`."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Create a batch from a string or binary column, treating nulls as empty."""
        column = pc.fill_null(column.cast(pa.large_binary()), b"")
        column = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lower(self) -> "Texts":
        """Lowercase ASCII letters only."""
        return Texts(self.data.lower(), self.offsets)

    def words(self, pattern: str) -> "Words":
        """Tokenize into runs of a character class, which must match either all non-ASCII characters or none."""
        lookup_table = bytes(bool(re.match(pattern, chr(byte))) for byte in range(256))
        is_word_byte = np.frombuffer(self.data.translate(lookup_table), bool)
        is_boundary = np.ones(len(is_word_byte) + 1, bool)
        is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
        is_boundary[self.offsets] = True
        starts = np.flatnonzero(is_word_byte & is_boundary[:-1])
        ends = np.flatnonzero(is_word_byte & is_boundary[1:]) + 1
        return Words(self.data, starts, ends, np.searchsorted(starts, self.offsets))

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


@dataclass(frozen=True)
class Words:
    """Byte ranges of words. The words of text i have indices in [`offsets[i]`, `offsets[i + 1]`)."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return hash_ranges(self.data, self.starts, self.ends - self.starts)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.starts))

    def shingles(self, width: int) -> np.ndarray:
        """Hash the shingle of `width` words starting at each word, truncated at the end of its text."""
        hashes = self.hashes()
        remaining = self.remaining()
        shingle_hashes = hashes.copy()
        for shift in range(1, width):
            shingle_hashes *= GOLDEN_GAMMA
            shingle_hashes[:-shift] += hashes[shift:] * (remaining[:-shift] > shift)
        return mix64(shingle_hashes)

    def strings(self, indices: pa.Array) -> pa.Array:
        """Return the words at the given indices, with null for a null index."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        return (
            Texts(self.data, boundaries)
            .to_arrow()
            .take(pc.multiply(indices, 2))
            .cast(pa.binary())
        )


def slice_batches(
    batches: Iterable[Rows], column: str = "text", max_bytes: int = SLICE_BYTES
) -> Iterator[Rows]:
    """Split Arrow batches at row boundaries into slices holding at most `max_bytes` of `column`, plus one row."""
    for batch in batches:
        values = batch[column] if isinstance(batch, pa.RecordBatch) else batch
        sizes = (
            pc.fill_null(pc.binary_length(values), 0).to_numpy().astype(np.int64)
            + _ROW_BYTES
        )
        for start, end in iter_runs((np.cumsum(sizes) - sizes) // max_bytes):
            yield batch.slice(start, end - start)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def iter_runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the start and exclusive end of each run of equal values."""
    starts = run_starts(values).tolist()
    return zip(starts, [*starts[1:], len(values)])


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and position within its group."""
    group_idx = np.repeat(np.arange(len(counts)), counts)
    return group_idx, np.arange(len(group_idx)) - counts_to_offsets(counts)[group_idx]


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum integer or boolean values between consecutive offsets."""
    return np.diff(counts_to_offsets(values)[offsets])


def sum_by_key(
    keys: np.ndarray, weights: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and each key's total weight, or its count if no weights are given."""
    if weights is None:
        return np.unique(keys, return_counts=True)
    order = np.argsort(keys)
    starts = run_starts(keys[order])
    return keys[order[starts]], segment_sums(
        weights[order], np.append(starts, len(keys))
    )


def sliding_uint64(data: bytes) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end of the data."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def hash_ranges(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range by summing its 8-byte blocks, each mixed with its position."""
    n_blocks = (lengths + 7) >> 3
    range_idx, block_idx = expand_group_indices(n_blocks)
    bytes_left = lengths[range_idx] - 8 * block_idx
    blocks = (
        sliding_uint64(data)[starts[range_idx] + 8 * block_idx]
        & LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
    )
    prefix_sums = np.zeros(len(blocks) + 1, np.uint64)
    np.cumsum(
        mix64(blocks + bytes_left.astype(np.uint64) * GOLDEN_GAMMA), out=prefix_sums[1:]
    )
    return np.diff(prefix_sums[counts_to_offsets(n_blocks)])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)
