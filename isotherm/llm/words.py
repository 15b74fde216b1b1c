"""Vectorized tokenization and word hashing for batches of texts, split on ASCII whitespace."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from isotherm.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    flat_bytes,
    offsets_to_segment_ids,
    mix64,
)

# Words up to this length are hashed in vectorized 8-byte chunks, longer ones individually.
_SHORT_WORD_BYTES = 64
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words:
    """Word offsets for a batch of UTF-8 texts, indexed consecutively across the batch.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` spans bytes ``edges[t]:edges[t + 1]`` and
    words ``bounds[t]:bounds[t + 1]``. ``inside`` is a mask of the non-whitespace bytes.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.edges = flat_bytes(texts)
        self.inside = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        padded = np.pad(self.inside, 1)
        prev_in_word = padded[:-1]
        next_in_word = padded[1:]
        is_boundary = ~(prev_in_word & next_in_word)
        is_boundary[self.edges] = True
        self.starts = np.flatnonzero(is_boundary & next_in_word)
        self.ends = np.flatnonzero(is_boundary & prev_in_word)
        self.bounds = np.searchsorted(self.starts, self.edges)

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def leading_bytes(self, count: int) -> np.ndarray:
        """Pack up to ``count`` (at most 8) leading bytes of each word into an integer."""
        lengths = np.minimum(self.ends - self.starts, count)
        return self._eight_at[self.starts] & _PREFIX_BYTE_MASKS[lengths]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        chunks = self._eight_at
        lengths = self.ends - self.starts
        hashes = mix64(lengths.view(np.uint64) * GOLDEN_GAMMA + self.leading_bytes(8))
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            chunk = (
                chunks[self.starts[pending] + offset]
                & _PREFIX_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] + chunk)
            pending = pending[remaining > 8]
        for idx in pending:
            hashes[idx] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[idx] : self.ends[idx]]
            )
        return hashes

    def windows(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and 64-bit hash of every word n-gram within a single text."""
        hashes, span = self.hashes(), 1
        while span < ngram_size:
            step = min(span, ngram_size - span)
            hashes = mix64(hashes[:-step] * GOLDEN_GAMMA + hashes[step:])
            span = span + step
        remaining = self.bounds[1:][offsets_to_segment_ids(self.bounds)] - np.arange(
            len(self)
        )
        ngram_starts = np.flatnonzero(remaining >= ngram_size)
        return ngram_starts, hashes[ngram_starts]

    def covered_by(self, ngram_starts: np.ndarray, ngram_size: int) -> np.ndarray:
        """Return a mask of the words covered by any n-gram starting at ``ngram_starts``."""
        ngram_ends = np.zeros(len(self), np.int64)
        ngram_ends[ngram_starts] = ngram_starts + ngram_size
        return np.maximum.accumulate(ngram_ends) > np.arange(len(self))

    def spaced(self, word_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected words, each followed by a space, and output offsets for all words."""
        lengths = self.ends - self.starts
        content = self.data[self.inside][np.repeat(word_mask, lengths)]
        offsets = sizes_to_offsets((lengths + 1) * word_mask)
        is_content = np.ones(offsets[-1], bool)
        is_content[offsets[1:][word_mask] - 1] = False
        output = np.full(offsets[-1], 0x20, np.uint8)
        output[is_content] = content
        return output, offsets

    @cached_property
    def _eight_at(self) -> np.ndarray:
        """The eight bytes starting at each byte offset, viewed as a little-endian uint64."""
        return np.ndarray(len(self.data), "<u8", np.pad(self.data, (0, 8)), strides=1)
