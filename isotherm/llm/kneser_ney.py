"""An interpolated, modified Kneser-Ney model of word n-grams (Chen and Goodman, 1998).

This module implements the formulas over sorted hash arrays. ``ngram_model`` counts a corpus's
n-grams and shards the model across many such arrays.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from isotherm.llm.arrays import SortedHashMap, run_starts, mix64
from isotherm.llm.vocabulary import pad_with_boundaries

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Surprisal is stored in fixed point so that sums do not depend on the order of addition.
UNITS_PER_NAT = 1 << 24


@dataclass(frozen=True)
class NgramPacking:
    """Bit-packs n-grams into the columns of an integer matrix, using as many rows as needed.

    The last token occupies the lowest bits of the first row. Tokens overflow into the next row.
    """

    vocabulary_size: int
    order: int

    @property
    def bits(self) -> int:
        return (self.vocabulary_size - 1).bit_length()

    @property
    def width(self) -> int:
        return self._place(self.order - 1)[0] + 1

    def ngrams(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Pack the n-gram ending at each token and each text end, left-padded with boundaries."""
        padded, positions = pad_with_boundaries(tokens, offsets, self.order)
        is_target = np.zeros(len(padded), bool)
        is_target[positions] = is_target[
            offsets[1:] + self.order * np.arange(1, len(offsets))
        ] = True
        ends = np.flatnonzero(is_target)
        ngrams = np.zeros((self.width, len(ends)), np.int64)
        for lag in range(self.order):
            row, shift = self._place(lag)
            ngrams[row] |= padded[ends - lag] << shift
        return ngrams

    def tokens(self, ngrams: np.ndarray, lag: int) -> np.ndarray:
        """Return the token ``lag`` positions before the last in each n-gram."""
        row, shift = self._place(lag)
        return ngrams[row] >> shift & (1 << self.bits) - 1

    def split(self, ngrams: np.ndarray) -> np.ndarray:
        """Unpack n-grams into one row per token position, last token first."""
        tokens = [self.tokens(ngrams, lag) for lag in range(self.order)]
        return np.stack(tokens, dtype=np.uint32, casting="unsafe")

    def join(self, tokens: np.ndarray) -> np.ndarray:
        """Pack token rows into n-grams. This is the inverse of ``split``."""
        ngrams = np.zeros((self.width, tokens.shape[1]), np.int64)
        for lag in range(self.order):
            row, shift = self._place(lag)
            ngrams[row] |= tokens[lag].astype(np.int64) << shift
        return ngrams

    def suffixes(self, ngrams: np.ndarray, length: int) -> np.ndarray:
        """Truncate the n-grams to their last ``length`` tokens."""
        return self._only(ngrams, range(length))

    def contexts(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the n-grams with their last token masked out."""
        return self._only(ngrams, range(1, self.order))

    def _only(self, ngrams: np.ndarray, lags: range) -> np.ndarray:
        masks = np.zeros((self.width, 1), np.int64)
        for row, shift in map(self._place, lags):
            masks[row] |= (1 << self.bits) - 1 << shift
        return ngrams & masks

    def _place(self, lag: int) -> tuple[int, int]:
        row, slot = divmod(lag, 63 // self.bits)
        return row, slot * self.bits


class NgramLevel:
    """Discounted n-gram probabilities and context backoff weights for one order.

    The input must include either all n-grams of a context or none.
    """

    def __init__(
        self,
        ngrams: np.ndarray,
        counts: np.ndarray,
        taken: Sequence[float],
        packing: NgramPacking,
    ):
        contexts, context_ids = np.unique_inverse(ngram_keys(packing.contexts(ngrams)))
        discounted_probs, backoffs = _apply_discounts(context_ids, counts, taken)
        self.shares = SortedHashMap(ngram_keys(ngrams), discounted_probs)
        self.backoffs = SortedHashMap(contexts, backoffs)


@dataclass(frozen=True)
class KneserNey:
    """A language model with unigram probabilities and one ``NgramLevel`` per order from 2 up."""

    packing: NgramPacking
    unigrams: np.ndarray
    levels: list[NgramLevel]

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each full-order n-gram's last token given its context."""
        probs = self.unigrams[self.packing.tokens(ngrams, 0)]
        for order, level in enumerate(self.levels, 2):
            suffixes = self.packing.suffixes(ngrams, order)
            weights = level.backoffs.get(
                ngram_keys(self.packing.contexts(suffixes)), 1.0
            )
            probs = level.shares.get(ngram_keys(suffixes), 0.0) + weights * probs
        return probs

    def surprises(self, ngrams: np.ndarray) -> np.ndarray:
        """Return each n-gram's surprisal (negative log probability) in fixed-point units."""
        return _quantize_surprisal(self.probabilities(ngrams))


def surprisals_from_counts(
    ngrams: np.ndarray,
    unigrams: np.ndarray,
    taken: Sequence[Sequence[float]],
    packing: NgramPacking,
) -> np.ndarray:
    """Compute surprisals of n-gram occurrences directly from their own counts, without lookups.

    The input must include either all n-grams of a pivot or none. ``taken`` holds the discounts for
    each order from 2 up.
    """

    def compute_probabilities(occurrences: np.ndarray, order: int) -> np.ndarray:
        if order == 1:
            return unigrams[packing.tokens(occurrences, 0)]
        distinct, inverse = _unique_ngrams(occurrences)
        probs = compute_probabilities(packing.suffixes(distinct, order - 1), order - 1)
        context_ids = _unique_ngrams(packing.contexts(distinct))[1]
        discounted_probs, backoffs = _apply_discounts(
            context_ids, np.bincount(inverse), taken[order - 2]
        )
        probs *= backoffs[context_ids]
        probs += discounted_probs
        return probs[inverse]

    return _quantize_surprisal(compute_probabilities(ngrams, packing.order))


def ngram_keys(ngrams: np.ndarray) -> np.ndarray:
    """Return a key per n-gram: its packed value if that fits one integer, else a 64-bit hash."""
    keys = ngrams[-1]
    for row in ngrams[:-1][::-1]:
        keys = mix64(keys.view(np.uint64)).view(np.int64) ^ row
    return keys


def unigram_probabilities(counts: np.ndarray, taken: Sequence[float]) -> np.ndarray:
    """Return unigram probabilities with the discounted mass redistributed uniformly."""
    if not counts.any():
        return np.full(len(counts), 1 / len(counts))
    discount_mass = _discounts_for_counts(counts, taken)
    return (counts - discount_mass + discount_mass.mean()) / counts.sum()


def discounts(count_of_counts: dict[int, int]) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams per count."""
    freqs = [count_of_counts.get(count, 0) for count in range(5)]
    if not all(freqs[1:]):
        return FALLBACK_DISCOUNTS
    scale = freqs[1] / (freqs[1] + 2 * freqs[2])
    estimates = tuple(n - (n + 1) * scale * freqs[n + 1] / freqs[n] for n in (1, 2, 3))
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


def _unique_ngrams(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique n-grams and the inverse indices that reconstruct the input."""
    sort_indices = (
        np.lexsort(ngrams[::-1]) if len(ngrams) > 1 else np.argsort(ngrams[0])
    )
    ngrams = ngrams.take(sort_indices, axis=1)
    is_first = run_starts(*ngrams)
    inverse = np.empty(len(sort_indices), np.int32)
    inverse[sort_indices] = is_first.cumsum(dtype=np.int32) - 1
    return ngrams.compress(is_first, axis=1), inverse


def _apply_discounts(
    context_ids: np.ndarray, counts: np.ndarray, taken: Sequence[float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's discounted probability and each context's backoff weight."""
    discount_mass = _discounts_for_counts(counts, taken)
    totals = np.bincount(context_ids, counts)
    return (counts - discount_mass) / totals[context_ids], np.bincount(
        context_ids, discount_mass
    ) / totals


def _quantize_surprisal(probs: np.ndarray) -> np.ndarray:
    return np.rint(-np.log(probs) * UNITS_PER_NAT).astype(np.int64)


def _discounts_for_counts(counts: np.ndarray, taken: Sequence[float]) -> np.ndarray:
    return np.array([0, *taken])[np.minimum(counts, 3)]
