"""Batched shuffling of NumPy records, with one message row per sending task and recipient.

With trillions of small records, one Spark row per record would take many times the data's size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from isotherm.llm.arrays import run_starts

MESSAGE_SCHEMA = "recipient int, sender int, content binary"
_ARROW_SCHEMA = pa.schema(
    {"recipient": pa.int32(), "sender": pa.int32(), "content": pa.binary()}
)
_COUNT_BYTES = 4


def pack(*columns: np.ndarray) -> bytes:
    """Delta-encode and compress equal-length 64-bit integer columns. Sorted ones compress best."""
    deltas = np.stack([column.view(np.int64) for column in columns])
    deltas[:, 1:] -= deltas[:, :-1]
    byte_planes = deltas.view(np.uint8).reshape(len(columns), -1, 8).transpose(0, 2, 1)
    header = deltas.shape[1].to_bytes(_COUNT_BYTES)
    return header + pa.compress(byte_planes.tobytes(), "zstd", asbytes=True)


def unpack(payload: bytes, num_columns: int) -> np.ndarray:
    """Decode a ``pack`` payload into an int64 matrix with one row per packed column."""
    count = int.from_bytes(payload[:_COUNT_BYTES])
    byte_planes = np.frombuffer(
        pa.decompress(payload[_COUNT_BYTES:], 8 * num_columns * count, "zstd"), "u1"
    )
    deltas = np.ascontiguousarray(
        byte_planes.reshape(num_columns, 8, count).transpose(0, 2, 1)
    )
    return deltas.view(np.int64).reshape(num_columns, count).cumsum(axis=1)


def pack_small(*columns: np.ndarray) -> bytes:
    """Compress unsorted uint32 columns whose values are mostly small.

    A column's four byte planes are compressed separately because their distributions differ.
    """
    values = np.stack(columns, dtype=np.uint32, casting="unsafe")
    byte_planes = values.view(np.uint8).reshape(*values.shape, 4).transpose(0, 2, 1)
    chunks = [
        pa.compress(plane.tobytes(), "zstd", asbytes=True)
        for column_planes in byte_planes
        for plane in column_planes
    ]
    return b"".join(
        [np.array([values.shape[1], *map(len, chunks)], np.uint32).tobytes(), *chunks]
    )


def unpack_small(payload: bytes, num_columns: int) -> np.ndarray:
    """Decode a ``pack_small`` payload into a uint32 matrix with one row per packed column."""
    header = np.frombuffer(payload, np.uint32, 1 + 4 * num_columns)
    (count, *sizes), start = header.tolist(), header.nbytes
    values = np.empty((num_columns, count, 4), np.uint8)
    for plane_index, size in enumerate(sizes):
        plane = pa.decompress(payload[start : start + size], count, "zstd")
        values[plane_index // 4, :, plane_index % 4] = np.frombuffer(plane, np.uint8)
        start += size
    return values.view(np.uint32).reshape(num_columns, count)


def iter_recipient_slices(recipients: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield ``(recipient, slice)`` for each distinct recipient in a sorted array."""
    starts = np.flatnonzero(run_starts(recipients)).tolist()
    for start, stop in zip(starts, [*starts[1:], len(recipients)], strict=False):
        yield int(recipients[start]), slice(start, stop)


def build_messages(sender: int, payloads: dict[int, bytes]) -> pa.Table:
    """Build a message table with one row for each recipient's payload."""
    return pa.table(
        [list(payloads), [sender] * len(payloads), list(payloads.values())],
        _ARROW_SCHEMA,
    )


def payloads_by_sender(messages: pa.Table) -> dict[int, bytes]:
    """Map each sender to its payload, sorted by sender ID."""
    senders = messages["sender"].to_pylist()
    payloads = messages["content"].to_pylist()
    return dict(sorted(zip(senders, payloads, strict=True)))
