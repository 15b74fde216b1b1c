import hashlib
import itertools
import os
import random
import struct
import sys

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from isotherm.llm import bpe, reports
from isotherm.llm.lockstep_encoder import LockstepEncoder
from isotherm.llm.prefix_encoder import PrefixEncoder
from tests.llm.support import (
    CLASHING_NAMES,
    binary,
    documents,
    make_edge_case_rows,
    read_rows,
)
from tests.support import assert_same_rows, physical_plan, collect_rows

FRAGMENTS = [
    *"'stremvld A9.!\n\t\r\x0b\x1c\x85  é中½\U0001f600",
    "<|endoftext|>",
    "<|",
    "  ",
]


@pytest.fixture(scope="module")
def tokenizer(spark):
    return bpe.load_tokenizer(spark)


@pytest.fixture(scope="module")
def library():
    return load_reference_tokenizer()


def load_reference_tokenizer():
    return tokenizers.Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{bpe.DEFAULT_VOCABULARY}"
    )


def encode_with_bpe(tokenizer, texts):
    return [
        np.frombuffer(ids, "<u4").tolist()
        for ids in tokenizer.encode(binary(texts)).to_pylist()
    ]


def encode_with_reference(reference_tokenizer, texts):
    return [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]


def merge_by_rank(piece: bytes, merges: list) -> list[bytes]:
    tokens = [bytes([byte]) for byte in piece]
    while candidates := [
        (merges.index(pair), i)
        for i, pair in enumerate(itertools.pairwise(tokens))
        if pair in merges
    ]:
        position = min(candidates)[1]
        tokens[position : position + 2] = [tokens[position] + tokens[position + 1]]
    return tokens


@pytest.mark.parametrize("seed", range(30))
def test_encoders_match_naive_bpe_on_every_prefix(seed):
    rng = random.Random(seed)
    vocabulary = [b"a", b"b"]
    merges = []
    while len(merges) < 14:
        pair = rng.choice(vocabulary), rng.choice(vocabulary)
        if b"".join(pair) not in vocabulary and len(b"".join(pair)) < 8:
            merges.append(pair)
            vocabulary.append(b"".join(pair))
    token_to_id = {
        token: i
        for i, token in enumerate(
            [bytes([byte]) for byte in range(256)] + vocabulary[2:]
        )
    }
    encoder = PrefixEncoder(token_to_id, merges)
    piece = bytes(rng.choices(b"aab", k=80))
    prefixes = [merge_by_rank(piece[: end + 1], merges) for end in range(len(piece))]
    assert encoder.last_tokens(piece) == [
        token_to_id[tokens[-1]] for tokens in prefixes
    ]
    actual, offsets = LockstepEncoder(encoder).encode(pa.array(map(b"".join, prefixes)))
    expected = [[token_to_id[token] for token in tokens] for tokens in prefixes]
    assert [ids.tolist() for ids in np.split(actual, offsets[1:-1])] == expected


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_token_ids_match_reference_tokenizer(tokenizer, library, texts):
    assert encode_with_bpe(tokenizer, texts) == encode_with_reference(library, texts)


def test_encoding_matches_reference_across_unicode_ranges(tokenizer, library):
    code_points = [*range(0x3100), *range(0xE000, sys.maxunicode, 211)]
    texts = [
        "".join(f"a{chr(n)}1{chr(n)}. {chr(n)}'s" for n in code_points[k::50])
        for k in range(50)
    ]
    assert encode_with_bpe(tokenizer, texts) == encode_with_reference(library, texts)


def test_special_tokens_can_be_encoded_as_plain_text(spark):
    reference_tokenizer = load_reference_tokenizer()
    texts = ["one <|endoftext|>two"]
    reference_tokenizer.encode_special_tokens = True
    tokenizer = bpe.load_tokenizer(spark, match_special=False)
    assert encode_with_bpe(tokenizer, texts) == encode_with_reference(
        reference_tokenizer, texts
    )


def test_rejects_non_byte_level_vocabulary(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_tokenizer(spark, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def test_round_trip_preserves_edge_case_rows_and_columns(spark, tokenizer, library):
    rows = make_edge_case_rows()
    encoded_df = bpe.encode(documents(spark, rows, clashing=True), tokenizer)
    decoded_df = bpe.decode(encoded_df, tokenizer).select(
        "doc_id", "text", "token_ids", *CLASHING_NAMES
    )
    expected = [
        (doc_id, text or "", *encode_with_reference(library, [text]), *CLASHING_NAMES)
        for doc_id, text, _ in rows
    ]
    assert_same_rows(decoded_df, expected)


def test_decoding_malformed_sequences_matches_reference(spark, tokenizer, library):
    truncated_char_ids = encode_with_reference(library, ["中"])[0][:1] + [64]
    sequences = [
        (truncated_char_ids,),
        ([64, 99_999, None, -1, 50256],),
        ([],),
        (None,),
    ]
    decoded_df = bpe.decode(
        spark.createDataFrame(sequences, "token_ids array<int>").coalesce(1), tokenizer
    )
    expected = [library.decode(truncated_char_ids), "a<|endoftext|>", "", ""]
    assert [text for _, text in collect_rows(decoded_df)] == expected


def test_empty_input_round_trips_without_shuffle(spark, tokenizer):
    empty_df = spark.createDataFrame([], "doc_id bigint, text string").coalesce(1)
    result_df = bpe.decode(bpe.encode(empty_df, tokenizer), tokenizer)
    assert collect_rows(result_df) == []
    assert "Exchange" not in physical_plan(result_df)


def test_report_hashes_token_ids_and_decoded_text(spark, sample_dir, library):
    expected = []
    for doc_id, text in read_rows(sample_dir):
        (ids,) = encode_with_reference(library, [text])
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            library.decode(ids, False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *[hashlib.sha256(payload).hexdigest() for payload in payloads],
            )
        )
    assert_same_rows(reports.bpe_round_trip(spark, sample_dir), expected)
