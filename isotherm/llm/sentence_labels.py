"""Derive sentence-level toxicity labels from document-level annotations.

Every sentence of a clean document is clean, but so are most sentences of a toxic one. The toxic
sentences are identified by fragments (words and word prefixes) that occur almost exclusively in
toxic documents.
"""

import re
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, inline, lit

from isotherm.llm.arrays import SortedHashMap, offsets_to_segment_ids
from isotherm.llm.spans import extract_spans
from isotherm.llm.tasks import map_blocks, count_keys, utf8
from isotherm.llm.words import Words

STEM_BYTES = (4, 5, 6, 7)
MAX_FRAGMENTS = 100_000

# Use only a document's top-scoring fragments. Its other words may score well only due to duplication.
FRAGMENTS_PER_DOCUMENT = 4
MIN_SHARE_OF_BEST = 0.1

# Assumed probability that a document containing a toxic fragment is labelled clean.
LABEL_NOISE = 0.1
# Approximate number of false-positive fragments allowed by the significance threshold.
FALSE_FRAGMENTS = 5

# Sentences end at terminal punctuation or a line break. Longer ones are split after 40 words.
_SENTENCE_PATTERN = re.compile(r"(?:\S{0,99}[^\s.!?][^\S\n]{1,9}){0,39}\S{1,100}")


def label_sentences(documents: DataFrame) -> DataFrame:
    """Convert materialized (``text``, ``toxic``) rows to (``sentence``, ``toxic``, ``cue``) rows.

    A toxic document yields the sentences that contain a cue: a word matching one of the document's
    top-scoring, statistically significant fragments. Its other sentences are left unlabelled.
    """
    toxic_docs, clean_docs = (
        documents.filter(col("toxic") == label) for label in (1, 0)
    )
    fragment_scores, threshold = _score_fragments(toxic_docs, clean_docs)
    scores_broadcast = documents.sparkSession.sparkContext.broadcast(fragment_scores)

    def find_toxic_in_block(texts: pa.Array) -> pa.Array:
        toxic_sentences = [
            _find_toxic_sentences(text, scores_broadcast.value, threshold)
            for text in texts.to_pylist()
        ]
        return pa.array(
            toxic_sentences,
            pa.list_(pa.struct({"sentence": pa.string(), "cue": pa.string()})),
        )

    def split_block(texts: pa.Array) -> pa.Array:
        return pa.array(map(_split_sentences, texts.to_pylist()), pa.list_(pa.string()))

    toxic_sentences = map_blocks(
        find_toxic_in_block, utf8(), "array<struct<sentence: string, cue: string>>"
    )
    clean_sentences = explode(map_blocks(split_block, utf8(), "array<string>")).alias(
        "sentence"
    )
    return toxic_docs.select(
        lit(1).alias("toxic"), inline(toxic_sentences)
    ).unionByName(
        clean_docs.select(lit(0).alias("toxic"), clean_sentences),
        allowMissingColumns=True,
    )


def _split_sentences(text: bytes) -> list[str]:
    return _SENTENCE_PATTERN.findall(text.decode(errors="replace"))


def _find_toxic_sentences(
    text: bytes, fragment_scores: SortedHashMap, threshold: float
) -> list[tuple[str, str]]:
    sentences = _split_sentences(text)
    spans, offsets = extract_spans(pa.array(sentences, pa.binary()))
    scores = fragment_scores.get(_fragment_keys(spans).ravel(), 0.0)
    scores = scores.reshape(1 + len(STEM_BYTES), -1).max(axis=0)
    top_scores = np.unique(np.append(scores, 0))[-FRAGMENTS_PER_DOCUMENT:]
    cue_indices = np.flatnonzero(
        scores >= max(threshold, top_scores[0], MIN_SHARE_OF_BEST * top_scores[-1])
    )
    matches = zip(
        offsets_to_segment_ids(offsets)[cue_indices],
        spans.take(cue_indices).to_pylist(),
        strict=True,
    )
    return [
        (sentences[sentence_id], cue.decode(errors="ignore"))
        for sentence_id, cue in matches
    ]


def _score_fragments(
    toxic_docs: DataFrame, clean_docs: DataFrame
) -> tuple[SortedHashMap, float]:
    """Return the fragments' toxicity log-likelihood ratios and a significance threshold."""
    toxic_prior = 1 / (1 + (clean_docs.count() + 1) / (toxic_docs.count() + 1))
    log_ratios = log((1 - LABEL_NOISE) / toxic_prior), log(
        LABEL_NOISE / (1 - toxic_prior)
    )
    toxic_weights, clean_weights = (
        count_keys(df.select(utf8()), _distinct_fragments).select(
            "key", (col("count") * log_ratio).alias("weight")
        )
        for df, log_ratio in zip((toxic_docs, clean_docs), log_ratios, strict=True)
    )
    weights = (
        toxic_weights.union(clean_weights)
        .groupBy("key")
        .agg(F.sum("weight").alias("weight"))
    )
    ranked_fragments = weights.filter("weight > 0").orderBy(desc("weight"), "key")
    top_fragments = ranked_fragments.limit(MAX_FRAGMENTS).toArrow()
    fragment_scores = SortedHashMap(
        top_fragments["key"].to_numpy(), top_fragments["weight"].to_numpy()
    )
    return fragment_scores, log(len(fragment_scores) / FALSE_FRAGMENTS + 2)


def _distinct_fragments(texts: pa.Array) -> np.ndarray:
    """Return the fragment keys of each text's distinct spans."""
    spans, offsets = extract_spans(texts)
    fragments = _fragment_keys(spans)
    dedup_keys = fragments[0] + offsets_to_segment_ids(offsets).view(np.uint64)
    return fragments[:, np.unique(dedup_keys, return_index=True)[1]].ravel()


def _fragment_keys(spans: pa.Array) -> np.ndarray:
    """Return one column of keys per span: the full span's hash, then one key per prefix length."""
    words = Words(spans)
    prefix_keys = [
        words.leading_bytes(n_bytes) << 8 | n_bytes for n_bytes in STEM_BYTES
    ]
    return np.stack([words.hashes(), *prefix_keys])
