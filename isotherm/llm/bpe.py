"""Encode and decode documents with a byte-level BPE vocabulary.

Each task pre-tokenizes its texts, encodes each distinct pre-token once, and gathers the ids. The
vocabulary is broadcast, and no shuffle is needed.
"""

import json
import os
import re
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.types import BinaryType

from isotherm.llm.arrays import binary_array, sizes_to_offsets, flat_bytes
from isotherm.llm.lockstep_encoder import LockstepEncoder
from isotherm.llm.pieces import find_pretoken_offsets
from isotherm.llm.prefix_encoder import PrefixEncoder
from isotherm.llm.tasks import map_blocks, utf8
from isotherm.sources import files

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

ID_TYPE = np.dtype("<u4")

# Each distinct pre-token is encoded once per block, so larger blocks save work.
_BLOCK_BYTES = 4 << 20

# Bytes stored unescaped in a vocabulary file. The rest map, in order, to code points from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_ESCAPED = dict(enumerate(sorted(set(range(0x100)) - set(_PRINTABLE)), 0x100))


@dataclass
class Tokenizer:
    """A BPE tokenizer defined by token ids, merge rules and special tokens that never merge."""

    ids: dict[bytes, int]
    merges: list[tuple[bytes, bytes]]
    special_ids: dict[bytes, int]
    match_special: bool = True

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text in a block as packed token ids."""
        data, text_offsets = flat_bytes(texts)
        pretoken_offsets = find_pretoken_offsets(
            data, text_offsets, self._special_pattern
        )
        pretokens = binary_array(data, pretoken_offsets).dictionary_encode()
        ids, id_offsets = self._encoder.encode(pretokens.dictionary)
        encoded = binary_array(ids.astype(ID_TYPE), id_offsets)
        for token, token_id in self.special_ids.items() if self.match_special else ():
            packed_id = token_id.to_bytes(ID_TYPE.itemsize, "little")
            encoded = pc.if_else(
                pc.equal(pretokens.dictionary, token), packed_id, encoded
            )
        packed, packed_offsets = flat_bytes(encoded.take(pretokens.indices))
        return binary_array(
            packed, packed_offsets[np.searchsorted(pretoken_offsets, text_offsets)]
        )

    def decode(self, packed: pa.Array) -> pa.Array:
        """Decode each sequence of packed token ids in a block to text."""
        data, seq_offsets = flat_bytes(packed)
        ids = np.minimum(data.view(ID_TYPE), len(self._contents) - 1)
        token_bytes, token_offsets = flat_bytes(self._contents.take(ids))
        texts = binary_array(
            token_bytes, token_offsets[seq_offsets // ID_TYPE.itemsize]
        ).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def __reduce__(self):
        """Pickle only the vocabulary. Each worker builds its own automata."""
        return Tokenizer, (self.ids, self.merges, self.special_ids, self.match_special)

    @cached_property
    def _encoder(self) -> LockstepEncoder:
        return LockstepEncoder(PrefixEncoder(self.ids, self.merges))

    @cached_property
    def _special_pattern(self) -> re.Pattern | None:
        if not (self.match_special and self.special_ids):
            return None
        return re.compile(
            b"|".join(map(re.escape, sorted(self.special_ids, reverse=True)))
        )

    @cached_property
    def _contents(self) -> pa.Array:
        """Token bytes indexed by id, with a trailing empty entry for out-of-range ids."""
        tokens = {
            token_id: token for token, token_id in (self.ids | self.special_ids).items()
        }
        return pa.array(
            [tokens.get(token_id, b"") for token_id in range(max(tokens) + 2)]
        )


def load_tokenizer(
    spark: SparkSession, path: str | None = None, match_special: bool = True
) -> Tokenizer:
    """Load a byte-level BPE vocabulary in the JSON format of the ``tokenizers`` library.

    ``path`` defaults to ``byte_bpe_50k.json`` in the local directory set by ``TOKENIZER_DIR``. If
    ``match_special`` is false, special token strings in the input are encoded as ordinary text.
    """
    path = (
        path
        or f"file:{Path(os.environ['TOKENIZER_DIR'], DEFAULT_VOCABULARY).absolute()}"
    )
    config = json.loads(files.read_text(spark, path))
    if not _is_plain_byte_bpe(config):
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
    model = config["model"]
    token_bytes = {
        token: token.translate(_ESCAPED).encode("latin-1") for token in model["vocab"]
    }
    merges = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return Tokenizer(
        {token_bytes[token]: token_id for token, token_id in model["vocab"].items()},
        [(token_bytes[left], token_bytes[right]) for left, right in merges],
        {token["content"].encode(): token["id"] for token in config["added_tokens"]},
        match_special,
    )


def _is_plain_byte_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
        and not any(map(model.get, model_options))
        and not any(
            token[name] for token in config["added_tokens"] for name in token_options
        )
    )


def encode(
    documents: DataFrame, tokenizer: Tokenizer, packed: bool = False
) -> DataFrame:
    """Tokenize each text without truncation, adding or replacing the ``token_ids`` column.

    The column is an array of ints or, if ``packed``, little-endian unsigned 32-bit integers in
    binary for data loaders to memory-map. Null or empty text has no tokens. Rows are encoded
    independently, so null ids and duplicate rows are safe, and empty input gives empty output.
    """
    bc_tokenizer = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_block(texts: pa.Array) -> pa.Array:
        ids = bc_tokenizer.value.encode(texts)
        return ids if packed else _unpack(ids)

    ids = map_blocks(
        encode_block, _valid_text(), "binary" if packed else "array<int>", _BLOCK_BYTES
    )
    return documents.withColumn("token_ids", ids)


def count_tokens(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``n_tokens``, the number of ids ``encode`` produces, without sending them to the JVM."""
    bc_tokenizer = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def count_block(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.diff(flat_bytes(bc_tokenizer.value.encode(texts))[1]) // ID_TYPE.itemsize
        )

    counts = map_blocks(count_block, _valid_text(), "bigint", _BLOCK_BYTES)
    return documents.withColumn("n_tokens", counts)


def decode(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids`` (array or packed), adding or replacing the ``text`` column.

    Null and out-of-vocabulary ids are skipped, and a null sequence decodes to an empty string.
    Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    bc_tokenizer = encoded.sparkSession.sparkContext.broadcast(tokenizer)
    if encoded.schema["token_ids"].dataType == BinaryType():
        packed = coalesce("token_ids", lit(b""))
    else:
        packed = arrow_udf(_pack, "binary")("token_ids")
    text = map_blocks(lambda block: bc_tokenizer.value.decode(block), packed, "string")
    return encoded.withColumn("text", text)


def _valid_text() -> Column:
    return utf8(make_valid_utf8("text"))


def _pack(sequences: pa.Array) -> pa.Array:
    ids = sequences.flatten().fill_null(-1).to_numpy().astype(ID_TYPE)
    return binary_array(
        ids, sizes_to_offsets(sequences.value_lengths().fill_null(0).to_numpy())
    )


def _unpack(packed: pa.Array) -> pa.Array:
    data, offsets = flat_bytes(packed)
    return pa.ListArray.from_arrays(
        offsets // ID_TYPE.itemsize, data.view(ID_TYPE).astype(np.int32)
    )
