"""Language model vocabulary: frequent words, with word shapes for out-of-vocabulary words."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, length, lit, pmod

from isotherm.llm import parcels
from isotherm.llm.arrays import SortedHashMap, offsets_to_segment_ids
from isotherm.llm.tasks import count_keys, utf8
from isotherm.llm.words import Words
from isotherm.sources.scratch import MaterializationScope

# A word's shape is a bitmask of the character classes it contains, plus a bit for long words.
_CHAR_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".!?",
    b",;:",
    b"#$%&*+/<=>@[\\]^_`{|}~",
)
_LONG_WORD_BYTES = 20
NUM_SHAPES = 2 ** (len(_CHAR_CLASSES) + 1)
_CHAR_CLASS_BITS = bytes(
    sum((byte in char_class) << bit for bit, char_class in enumerate(_CHAR_CLASSES))
    for byte in range(256)
)

# Marks the start and end of a text. Ids below ``NUM_SHAPES`` are shapes, and higher ids are words.
BOUNDARY_TOKEN = NUM_SHAPES


@dataclass(frozen=True)
class Vocabulary:
    """Maps every word to a token.

    ``counts`` holds each token's corpus frequency, and ``spellings`` holds the number of distinct
    words that map to it.
    """

    ids: SortedHashMap
    counts: np.ndarray
    spellings: np.ndarray

    def __len__(self) -> int:
        return len(self.counts)

    def __reduce__(self) -> tuple:
        # Every executor stores broadcasts on disk, so pack the counts to minimize their size.
        return _unpack_vocabulary, (self.ids, parcels.pack(self.counts, self.spellings))

    @property
    def token_type(self) -> np.dtype:
        return np.min_scalar_type(len(self) - 1)

    def tokens(self, words: Words) -> np.ndarray:
        """Return the token id of each word."""
        return self.tokens_of_keys(word_keys(words))

    def tokens_of_keys(self, keys: np.ndarray) -> np.ndarray:
        """Look up token ids for keys from ``word_keys``, falling back to the word shape."""
        return self.ids.get(keys, (keys % NUM_SHAPES).astype(self.token_type))

    def tokenize(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize a block of texts, returning the flat token ids and per-text offsets."""
        words = Words(texts)
        return self.tokens(words), words.bounds


def _unpack_vocabulary(ids: SortedHashMap, packed: bytes) -> Vocabulary:
    return Vocabulary(ids, *parcels.unpack(packed, 2))


def count_words(documents: DataFrame) -> DataFrame:
    """Return the ``key`` and ``count`` of every word in the corpus. Words are identified by hash."""
    return count_keys(documents.select(utf8()), _extract_word_keys)


def build_vocabulary(documents: DataFrame, size: int | None = None) -> Vocabulary:
    """Count all words in the corpus and build a vocabulary with ``choose_vocabulary``."""
    with MaterializationScope(documents.sparkSession) as scope:
        return choose_vocabulary(scope.store(count_words(documents)), size)


def choose_vocabulary(word_counts: DataFrame, size: int | None = None) -> Vocabulary:
    """Build a vocabulary from materialized word counts, by default of all words seen more than once.

    If ``size`` is set, fill up to that many tokens with the most frequent words, breaking ties by hash.
    """
    if size is not None and size <= BOUNDARY_TOKEN:
        raise ValueError(f"a vocabulary has at least {BOUNDARY_TOKEN + 1} tokens")
    shape = pmod("key", lit(NUM_SHAPES))
    bit_length = length(F.bin("count"))
    histogram = (
        word_counts.groupBy(shape, bit_length).agg(F.sum("count"), count("*")).collect()
    )
    shapes, bit_lengths, occurrences, num_distinct = (
        np.array(histogram, np.int64).reshape(-1, 4).T
    )
    if size is None:
        selected = word_counts.filter(col("count") > 1)
    else:
        max_words = size - BOUNDARY_TOKEN - 1
        # Prefilter on the bit length of the count so that only likely top words are sorted.
        min_bits = max(
            (
                n
                for n in bit_lengths
                if num_distinct[bit_lengths >= n].sum() >= max_words
            ),
            default=0,
        )
        selected = (
            word_counts.filter(bit_length >= int(min_bits))
            .orderBy(desc("count"), "key")
            .limit(max_words)
        )
    ranked = selected.toArrow().sort_by([("count", "descending"), ("key", "ascending")])
    keys, frequencies = map(np.asarray, ranked)

    counts, words_per_token = np.zeros((2, BOUNDARY_TOKEN + 1 + len(keys)), np.int64)
    np.add.at(counts, shapes, occurrences)
    np.add.at(words_per_token, shapes, num_distinct)
    tokens = np.arange(BOUNDARY_TOKEN + 1, len(counts)).astype(
        np.min_scalar_type(len(counts) - 1)
    )
    counts[tokens], words_per_token[tokens] = frequencies, 1
    np.subtract.at(counts, keys % NUM_SHAPES, counts[tokens])
    np.subtract.at(words_per_token, keys % NUM_SHAPES, 1)
    return Vocabulary(SortedHashMap(keys, tokens), counts, words_per_token)


def pad_with_boundaries(
    tokens: np.ndarray, offsets: np.ndarray, pad_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the tokens with ``pad_width`` boundary tokens around each text, and their new positions."""
    positions = np.arange(len(tokens)) + pad_width * (
        offsets_to_segment_ids(offsets) + 1
    )
    padded = np.full(len(tokens) + pad_width * len(offsets), BOUNDARY_TOKEN, np.int64)
    padded[positions] = tokens
    return padded, positions


def _extract_word_keys(texts: pa.Array) -> np.ndarray:
    return word_keys(Words(texts))


def word_keys(words: Words) -> np.ndarray:
    """Return each word's hash, with its shape encoded in the lowest bits."""
    class_bits = np.frombuffer(
        words.data.tobytes().translate(_CHAR_CLASS_BITS), np.uint8
    )
    is_long = (words.ends - words.starts > _LONG_WORD_BYTES).view(np.uint8)
    shapes = np.bitwise_or.reduceat(class_bits, words.starts) | is_long << len(
        _CHAR_CLASSES
    )
    return words.hashes() & ~np.uint64(NUM_SHAPES - 1) | shapes
