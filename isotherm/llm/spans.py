"""Split texts into short, normalized spans for toxicity detection."""

import string

import numpy as np
import pyarrow as pa

from isotherm.llm.arrays import (
    binary_array,
    sizes_to_offsets,
    offsets_to_segment_ids,
    run_starts,
)
from isotherm.llm.words import Words

# Longer words are split into sliding windows of this length with 50% overlap.
SPAN_BYTES = 24

_PUNCTUATION = string.punctuation.encode()


def extract_spans(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the spans in a block of UTF-8 texts and the offsets delimiting each text's spans.

    A span is a lowercased word with ASCII punctuation removed. Consecutive single letters, as in a
    word spelled out with spaces, are merged into one word.
    """
    normalized = [
        _lower(text).translate(None, _PUNCTUATION) for text in texts.to_pylist()
    ]
    words = Words(pa.array(normalized, pa.binary()))
    lengths = words.ends - words.starts
    is_single_char = (lengths == 1) | (
        (lengths == 2) & (words.data[words.starts] >= 0xC0)
    )
    is_word_start = (
        run_starts(is_single_char, offsets_to_segment_ids(words.bounds))
        | ~is_single_char
    )
    data = words.data[words.inside]
    word_offsets = sizes_to_offsets(lengths)[np.append(is_word_start, True)]
    text_offsets = sizes_to_offsets(is_word_start)[words.bounds]

    stride = SPAN_BYTES // 2
    span_offsets = sizes_to_offsets(
        np.maximum((np.diff(word_offsets) - 1) // stride, 1)
    )
    word_indices = offsets_to_segment_ids(span_offsets)
    window_indices = np.flatnonzero(np.diff(word_offsets)[word_indices] > SPAN_BYTES)
    starts = word_offsets[word_indices[window_indices]] + stride * (
        window_indices - span_offsets[word_indices[window_indices]]
    )
    windows = _gather_slices(
        data,
        starts,
        np.minimum(starts + SPAN_BYTES, word_offsets[word_indices[window_indices] + 1]),
    )
    word_indices[window_indices] = len(word_offsets) - 1 + np.arange(len(windows))
    return (
        pa.concat_arrays([binary_array(data, word_offsets), windows]).take(
            word_indices
        ),
        span_offsets[text_offsets],
    )


def _lower(text: bytes) -> bytes:
    return (
        text.lower()
        if text.isascii()
        else text.decode(errors="replace").lower().encode()
    )


def _gather_slices(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    offsets = sizes_to_offsets(stops - starts)
    shifts = np.repeat(starts - offsets[:-1], stops - starts)
    return binary_array(data[shifts + np.arange(len(shifts))], offsets)
