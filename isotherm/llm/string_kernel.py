"""A support vector machine with a gap-weighted subsequence kernel (Lodhi et al., 2002).

String similarity is based on shared three-byte subsequences, whose weights decay with the number
of skipped bytes. Inserting a character into a word therefore downweights a few features but removes
none. The SVM is trained in the span of a few landmark strings (Williams and Seeger, "Using the
Nyström method to speed up kernel machines", 2001).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import combinations

import numpy as np
import pyarrow as pa

from isotherm.llm.arrays import flat_bytes

# Factor applied to a subsequence's weight for each skipped byte.
DECAY = np.float32(0.6)

# Maximum number of subsequences per batch of equal-length strings.
_SUBSEQUENCE_BATCH_SIZE = 1 << 16
# Line search candidates, as fractions of a full Newton step from 0 to 1.
_STEP_LENGTHS = np.linspace(0, 1, 17) ** 2


def _group_by_length(strings: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of equal-length, non-empty strings as (indices, space-padded byte columns)."""
    data, offsets = flat_bytes(strings)
    lengths = np.diff(offsets)
    for length in np.unique(lengths[lengths > 0]).tolist():
        indices = np.flatnonzero(lengths == length)
        batch_size = max(
            1, _SUBSEQUENCE_BATCH_SIZE // len(_subsequences(length + 2)[1])
        )
        for start in range(0, len(indices), batch_size):
            batch_indices = indices[start : start + batch_size]
            chars = np.full((length + 2, len(batch_indices)), ord(" "), np.uint8)
            chars[1:-1] = data[offsets[batch_indices] + np.arange(length)[:, None]]
            yield batch_indices, chars


@cache
def _subsequences(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and weight of each three-byte subsequence for a given string length."""
    positions = np.array(list(combinations(range(length), 3))).T
    return positions, DECAY ** (positions[2] - positions[0] - 2).astype(np.float32)


@cache
def _decay_matrix(length: int) -> np.ndarray:
    """Return the gap weight between each position (row) and each earlier position (column)."""
    gaps = np.subtract.outer(np.arange(length), np.arange(length)) - 1
    return np.tril(DECAY ** gaps.astype(np.float32), -1)


def _kernel_norms(chars: np.ndarray) -> np.ndarray:
    """Return the kernel norm ``sqrt(K(s, s))`` of each string.

    Each pair of equal bytes is treated as the middle of a subsequence match and combined with the
    matching pairs before and after it.
    """
    length = len(chars)
    decays = _decay_matrix(len(chars))
    matches = (chars[:, None] == chars).astype(np.float32)
    before = decays @ (decays @ matches.reshape(length, -1)).reshape(matches.shape)
    after = decays.T @ (decays.T @ matches.reshape(length, -1)).reshape(matches.shape)
    return np.sqrt(np.einsum("ijn,ijn,ijn->n", before, matches, after))


class SubsequenceIndex:
    """Assigns ids to the subsequences of the given strings. Unseen subsequences map to id 0."""

    def __init__(self, strings: pa.Array):
        alphabet = np.union1d(flat_bytes(strings)[0], [ord(" ")])
        self._base = len(alphabet) + 1
        self._digits = np.zeros(256, np.int64)
        self._digits[alphabet] = np.arange(1, self._base)
        codes = [np.unique(self.codes(chars)) for _, chars in _group_by_length(strings)]
        self._known = np.unique(np.concatenate([[0], *codes]))

    def __len__(self) -> int:
        return len(self._known)

    def codes(self, chars: np.ndarray) -> np.ndarray:
        """Return indices into a ``table``, with a row per subsequence and a column per string."""
        digits, (first, second, third) = (
            self._digits[chars],
            _subsequences(len(chars))[0],
        )
        pairs = (digits[:, None] * self._base + digits) * self._base
        codes = pairs[first, second]
        codes += digits[third]
        return codes

    def table(self, values: np.ndarray) -> np.ndarray:
        """Build a dense lookup table indexed by code from one value per subsequence id."""
        table = np.zeros(self._base**3, values.dtype)
        table[self._known] = values
        return table


class NystromFeatureMap:
    """Maps strings to Nyström features, whose dot products approximate the normalized kernel."""

    def __init__(self, landmarks: pa.Array):
        self._subsequences = SubsequenceIndex(landmarks)
        self._numbers = self._subsequences.table(
            np.arange(len(self._subsequences), dtype=np.int32)
        )
        self._profiles = np.zeros((len(self._subsequences), len(landmarks)), np.float32)
        for indices, chars in _group_by_length(landmarks):
            subsequence_ids, profiles = self._profile(chars)
            self._profiles[np.ix_(subsequence_ids, indices)] = profiles.T
        eigenvalues, eigenvectors = np.linalg.eigh(
            (self._profiles.T @ self._profiles).astype(np.float64)
        )
        keep_mask = eigenvalues > 1e-4
        self._whitening = (
            eigenvectors[:, keep_mask] / np.sqrt(eigenvalues[keep_mask])
        ).astype(np.float32)

    def kernel(self, strings: pa.Array) -> np.ndarray:
        """Return the normalized kernel matrix between strings (rows) and landmarks (columns)."""
        kernel = np.zeros((len(strings), self._profiles.shape[1]), np.float32)
        for indices, chars in _group_by_length(strings):
            subsequence_ids, profiles = self._profile(chars)
            kernel[indices] = profiles @ self._profiles[subsequence_ids]
        return kernel

    def fit(
        self, strings: pa.Array, labels: np.ndarray, sample_weights: np.ndarray
    ) -> "KernelMachine":
        """Train an SVM on strings labelled -1 or 1, using a sample-weighted squared hinge loss."""
        weights, bias = fit_linear_svm(
            self.kernel(strings) @ self._whitening, labels, sample_weights
        )
        weights = self._profiles @ (self._whitening @ weights).astype(np.float32)
        return KernelMachine(self._subsequences, weights, bias)

    def _profile(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids of the subsequences present and their normalized weights per string."""
        subsequence_ids = self._numbers[self._subsequences.codes(chars)]
        n_strings = chars.shape[1]
        is_present = (
            np.bincount(subsequence_ids.ravel(), minlength=len(self._subsequences)) > 0
        )
        flat_indices = (np.cumsum(is_present) - 1)[
            subsequence_ids
        ] + is_present.sum() * np.arange(n_strings)
        weights = _subsequences(len(chars))[1][:, None] / _kernel_norms(chars)
        profiles = np.zeros((n_strings, is_present.sum()), np.float32)
        np.add.at(profiles.ravel(), flat_indices.ravel(), weights.ravel())
        return np.flatnonzero(is_present), profiles


@dataclass
class KernelMachine:
    """An SVM whose weighted sum of landmark kernels is collapsed to one weight per subsequence."""

    subsequences: SubsequenceIndex
    weights: np.ndarray
    bias: float

    def margins(self, strings: pa.Array) -> np.ndarray:
        """Return the decision function value for each string."""
        margins = np.full(len(strings), self.bias)
        for indices, chars in _group_by_length(strings):
            matched_weights = self._table.take(self.subsequences.codes(chars))
            margins[indices] += (
                _subsequences(len(chars))[1] @ matched_weights / _kernel_norms(chars)
            )
        return margins

    def __reduce__(self):
        return KernelMachine, (self.subsequences, self.weights, self.bias)

    @cached_property
    def _table(self) -> np.ndarray:
        return self.subsequences.table(self.weights)


def fit_linear_svm(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the weights and bias minimizing weighted squared hinge loss plus an L2 penalty on both.

    Uses Newton's method in the primal (Keerthi and DeCoste, 2005), which converges in a few steps.
    """
    samples = np.pad(features, ((0, 0), (0, 1)), constant_values=1)
    target_margins = np.sqrt(sample_weights).astype(samples.dtype)
    samples *= (labels * target_margins)[:, None]
    weights = np.zeros(samples.shape[1], samples.dtype)
    while True:
        violates_margin = samples @ weights < target_margins
        support_vectors = samples[violates_margin]
        hessian = support_vectors.T @ support_vectors + np.eye(len(weights))
        step = (
            np.linalg.solve(hessian, target_margins[violates_margin] @ support_vectors)
            - weights
        )
        candidates = (weights[:, None] + step[:, None] * _STEP_LENGTHS).astype(
            samples.dtype
        )
        hinge_losses = np.maximum(target_margins[:, None] - samples @ candidates, 0)
        losses = (candidates**2).sum(axis=0) + (hinge_losses**2).sum(axis=0)
        weights = candidates[:, losses.argmin()]
        if losses.min() >= losses[0] * (1 - 1e-4):
            return weights[:-1], float(weights[-1])
