"""Pre-tokenization for byte-level BPE. Merges never cross pre-token boundaries.

A pre-token is an English contraction, a run of letters, digits or other symbols with an optional
leading space, or a run of whitespace. Boundaries depend only on nearby characters, so they can be
computed for a whole block of texts with vectorized operations.
"""

import re
import sys

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

# Contraction suffixes, without the leading apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_UNKNOWN, _LETTER, _DIGIT, _SIGN, _BLANK = range(5)
_CHAR_CLASSES = np.zeros(sys.maxunicode + 1, np.uint8)


def find_pretoken_offsets(
    data: np.ndarray, text_offsets: np.ndarray, atomic_pattern: re.Pattern | None
) -> np.ndarray:
    """Return the pre-token byte offsets in valid UTF-8 data, given the text offsets.

    Each ``atomic_pattern`` match is one pre-token, and the text on each side is split separately.
    """
    raw = data.tobytes()
    text_ranges = (
        zip(text_offsets[:-1].tolist(), text_offsets[1:].tolist(), strict=True)
        if atomic_pattern
        else ()
    )
    spans = [
        match.span()
        for text_range in text_ranges
        for match in atomic_pattern.finditer(raw, *text_range)
    ]
    char_to_byte = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
    spans = np.searchsorted(char_to_byte, np.array(spans, np.int64).reshape(-1, 2))
    is_boundary = np.zeros(len(char_to_byte), bool)
    is_boundary[np.searchsorted(char_to_byte, text_offsets)] = is_boundary[spans] = True
    is_start = _find_pretoken_starts(
        np.frombuffer(raw.decode().encode("utf-32-le"), "<u4"), is_boundary
    )
    for start, stop in spans:
        is_start[start + 1 : stop] = False
    return char_to_byte[is_start]


def _find_pretoken_starts(
    code_points: np.ndarray, is_boundary: np.ndarray
) -> np.ndarray:
    char_classes = _lookup_char_classes(code_points)
    is_whitespace = char_classes == _BLANK
    is_start = is_boundary.copy()
    is_start[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (
        code_points[:-1] != ord(" ")
    )
    # Split off the last whitespace before non-whitespace. A space prefixes the next pre-token.
    is_start[:-2] |= is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-1]

    apostrophes = np.flatnonzero(is_start[:-1] & (code_points == ord("'")))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
    return is_start


def _lookup_char_classes(code_points: np.ndarray) -> np.ndarray:
    char_classes = _CHAR_CLASSES.take(code_points)
    if char_classes.all():
        return char_classes
    for code_point in np.unique(code_points[char_classes == _UNKNOWN]):
        _CHAR_CLASSES[code_point] = _classify_char(chr(code_point))
    return _CHAR_CLASSES.take(code_points)


def _classify_char(character: str) -> int:
    """Classify a character with ``tokenizers``, since Python's Unicode version may differ."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    for char_class, example in ((_LETTER, "a"), (_DIGIT, "1"), (_SIGN, "!")):
        if len(pre_tokenize(example + character)) == 1:
            return char_class
    return _BLANK
