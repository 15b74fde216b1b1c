"""Conversions between Arrow columns and flat NumPy arrays, and vectorized hashing."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text that a task processes at a time. Working memory is tens of times larger.
BLOCK_BYTES = 1 << 20

# The SplitMix64 finalizer's multipliers and the generator's odd increment.
_SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a binary array, which must have no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one value per segment between consecutive offsets."""
    offsets_buffer = pa.array(offsets * data.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def iter_blocks(values: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Split a binary array into blocks of whole values. An oversized value gets its own block."""
    offsets, start = flat_bytes(values)[1], 0
    while start < len(values):
        stop = max(
            start + 1, np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
        )
        yield values.slice(start, stop - start)
        start = stop


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment id of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def reduce_segments(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray, fill_value: np.generic
) -> np.ndarray:
    """Reduce each segment. ``fill_value`` is used for empty segments and sets the result dtype."""
    reduced = np.full(len(offsets) - 1, fill_value)
    non_empty = offsets[:-1] < offsets[1:]
    reduced[non_empty] = ufunc.reduceat(
        values, offsets[:-1][non_empty], dtype=reduced.dtype
    )
    return reduced


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the elements that differ from their predecessor in any key."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values. The hash is bijective, so there are no collisions."""
    hashes = values ^ (values >> 30)
    hashes *= _SPLITMIX_MULTIPLIERS[0]
    hashes ^= hashes >> 27
    hashes *= _SPLITMIX_MULTIPLIERS[1]
    hashes ^= hashes >> 31
    return hashes


class SortedHashMap:
    """A read-only map from 64-bit keys to numbers, backed by a sorted array of key hashes.

    Hashes are uniformly distributed, so their leading bits locate an entry within a probe or two.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        hashes = mix64(keys.astype(np.uint64))
        order = np.argsort(hashes)
        prefix_bits = len(keys).bit_length() + 1
        self._shift = 64 - prefix_bits
        self._hashes = np.append(hashes[order], ~np.uint64(0))
        self._values = np.append(values[order], values.dtype.type(0))
        prefixes = np.arange(1 << prefix_bits, dtype=np.uint64) << self._shift
        self._directory = np.searchsorted(self._hashes, prefixes).astype(np.int32)

    def __len__(self) -> int:
        return len(self._hashes) - 1

    def get(self, keys: np.ndarray, default: np.ndarray | float) -> np.ndarray:
        """Look up each key, returning ``default`` for missing keys."""
        hashes = mix64(keys.view(np.uint64))
        slots = self._directory[(hashes >> self._shift).view(np.int64)].astype(np.int64)
        pending = np.flatnonzero(self._hashes[slots] < hashes)
        while len(pending):
            slots[pending] += 1
            pending = pending[self._hashes[slots[pending]] < hashes[pending]]
        found = (self._hashes[slots] == hashes) & (slots < len(self))
        return np.where(found, self._values[slots], default)
