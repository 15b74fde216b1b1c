"""A distributed count-min sketch (Cormode and Muthukrishnan, 2005).

Counters saturate at two, since the only query is whether an item may occur more than once. Each
partition sketches its own items and sends the non-zero counters of each slice to that slice's task.
The task sums them and tells each sender which of its counters are saturated. The sketch therefore
scales with the data, and no single machine holds all of it.
"""

from dataclasses import dataclass

import numpy as np

from isotherm.llm import parcels
from isotherm.llm.arrays import run_starts, mix64

DEPTH = 2


@dataclass(frozen=True)
class CountMinSketch:
    """The dimensions of a sharded sketch: each slice has ``DEPTH`` rows of ``width`` counters."""

    slices: int
    width: int

    def sketch(self, items: np.ndarray) -> dict[int, bytes]:
        """Sketch one partition's 64-bit items and return the non-zero counters of each slice."""
        cells = np.sort(self._cells(items), axis=None)
        starts = np.flatnonzero(run_starts(cells))
        is_saturated = np.diff(starts, append=len(cells)) > 1
        slice_ids, positions = np.divmod(cells[starts], DEPTH * self.width)
        counters = 2 * positions + is_saturated
        return {
            slice_id: parcels.pack(counters[span])
            for slice_id, span in parcels.iter_recipient_slices(slice_ids)
        }

    def merge(self, sketches: dict[int, bytes]) -> dict[int, bytes]:
        """Sum one slice across sketches and return each sender's bitmap of saturated counters."""
        counters = {
            sender: parcels.unpack(payload, 1)[0]
            for sender, payload in sketches.items()
        }
        sums = np.zeros(DEPTH * self.width, np.uint8)
        for entries in counters.values():
            sums[entries >> 1] = np.minimum(sums[entries >> 1] + (entries & 1) + 1, 2)
        return {
            sender: np.packbits(sums[entries >> 1] > 1).tobytes()
            for sender, entries in counters.items()
        }

    def maybe_repeated(
        self, items: np.ndarray, bitmaps: dict[int, bytes]
    ) -> np.ndarray:
        """Flag a partition's items whose counters are all saturated, given each slice's bitmap."""
        cells = self._cells(items).ravel()
        order = np.argsort(cells)
        cells = cells[order]
        is_first = run_starts(cells)
        is_saturated = np.empty(is_first.sum(), bool)
        for slice_id, span in parcels.iter_recipient_slices(
            cells[is_first] // (DEPTH * self.width)
        ):
            bits = np.frombuffer(bitmaps[slice_id], np.uint8)
            is_saturated[span] = np.unpackbits(bits, count=span.stop - span.start)
        estimates = np.empty(len(cells), bool)
        estimates[order] = is_saturated[np.cumsum(is_first) - 1]
        return estimates.reshape(DEPTH, len(items)).all(axis=0)

    def _cells(self, items: np.ndarray) -> np.ndarray:
        """Return each item's flat counter index per row, laid out by slice and then by row."""
        cells = np.empty((DEPTH, len(items)), np.uint64)
        for row in range(DEPTH):
            hashes = mix64(items + row)
            slice_ids = (hashes >> 32) * self.slices >> 32
            buckets = (hashes & 0xFFFFFFFF) * self.width >> 32
            cells[row] = (slice_ids * DEPTH + row) * self.width + buckets
        return cells.view(np.int64)
