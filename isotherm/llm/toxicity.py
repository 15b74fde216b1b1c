"""Toxicity scoring that also detects insults obfuscated by splitting or inserted characters.

A text's score is the maximum over its spans, so an insult is never diluted by document length.
Spans are scored by a string-kernel support vector machine (SVM), trained on labelled sentences that
are each represented by their highest-scoring span (Andrews et al., "Support vector machines for
multiple-instance learning", 2002). If a text has exactly one flagged span, that span is ignored
when the labelled documents show that it is also used in clean texts.
"""

import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, xxhash64

from isotherm.llm.arrays import offsets_to_segment_ids, reduce_segments
from isotherm.llm.labelled import sample_per_label, join_texts
from isotherm.llm.precedents import SpanVotes, count_span_votes
from isotherm.llm.sentence_labels import label_sentences
from isotherm.llm.spans import extract_spans
from isotherm.llm.string_kernel import (
    KernelMachine,
    NystromFeatureMap,
    SubsequenceIndex,
)
from isotherm.llm.tasks import Batches, map_blocks, map_batches, utf8
from isotherm.sources.scratch import materialize

THRESHOLD = 0.5

# Maps SVM margins of +1 and -1 to scores of about 0.95 and 0.05.
_SIGMOID_SLOPE = 3.0
# Each distinct span is scored once per block, so larger blocks save work.
_BLOCK_BYTES = 4 << 20
_OUTVOTED = 4


@dataclass(frozen=True)
class TrainingConfig:
    """Training data limits and model hyperparameters.

    On average, at most ``max_documents`` per label are split into sentences. Training collects up to
    ``max_sentences`` toxic sentences and the ``max_clean_spans`` most frequent spans from clean
    ones. The SVM is fitted ``passes`` times, adding up to ``hard_cases`` hard negatives (the
    highest-scoring clean spans) each time. Each toxic span is augmented with about
    ``disguises * sqrt(count)`` variants that have one character inserted. Votes are stored for the
    ``max_precedents`` spans that are most often the only flagged span in a labelled document.
    """

    max_documents: int = 3000
    max_sentences: int = 10_000
    max_clean_spans: int = 200_000
    max_precedents: int = 512
    landmarks: int = 512
    passes: int = 4
    hard_cases: int = 1000
    disguises: int = 3
    cost: float = 10.0
    seed: int = 0


@dataclass(frozen=True)
class ToxicityClassifier:
    """A span-level SVM, plus label votes for texts with exactly one flagged span."""

    spans: KernelMachine
    precedents: SpanVotes = SpanVotes()

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return each text's maximum span score, ignoring spans overridden by the label votes."""
        spans, offsets, margins, sole_flagged = self._judge(texts)
        margins[sole_flagged[self.precedents.excuse(spans.take(sole_flagged))]] = (
            -np.inf
        )
        max_margins = reduce_segments(np.maximum, margins, offsets, np.float64(-np.inf))
        return pa.array((1 + np.tanh(_SIGMOID_SLOPE * max_margins / 2)) / 2)

    def lone_offences(self, texts: pa.Array) -> pa.Array:
        """Return each text's flagged span if it has exactly one, otherwise null."""
        spans, offsets, _, sole_flagged = self._judge(texts)
        span_indices = np.full(len(texts), -1)
        span_indices[np.searchsorted(offsets, sole_flagged, "right") - 1] = sole_flagged
        return spans.take(pa.array(span_indices, mask=span_indices < 0))

    def _judge(
        self, texts: pa.Array
    ) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
        """Return spans, per-text offsets, margins, and the index of any text's sole flagged span."""
        spans, offsets = extract_spans(texts)
        encoded = spans.dictionary_encode()
        margins = self.spans.margins(encoded.dictionary)[encoded.indices.to_numpy()]
        flagged = np.flatnonzero(margins >= 0)
        doc_indices = np.searchsorted(offsets, flagged, "right") - 1
        return (
            spans,
            offsets,
            margins,
            flagged[np.bincount(doc_indices)[doc_indices] == 1],
        )


def fit_on_documents(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityClassifier:
    """Train a classifier from ``labels`` with columns ``doc_id`` and ``toxic`` (1 toxic, 0 clean).

    Null labels, null ids and ids with no matching document are skipped.
    """
    sample = sample_per_label(
        labels.filter("toxic IN (0, 1)"), "toxic", config.max_documents
    )
    sample = join_texts(sample, documents)
    classifier = fit_on_sentences(materialize(label_sentences(sample)), config)
    labelled_spans = sample.withColumn(
        "span",
        _apply_classifier(classifier, ToxicityClassifier.lone_offences, "binary"),
    )
    return replace(
        classifier, precedents=count_span_votes(labelled_spans, config.max_precedents)
    )


def fit_on_sentences(
    sentences: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityClassifier:
    """Train a classifier from rows of ``sentence`` and ``toxic`` (1 or 0).

    An optional ``cue`` column gives the initial positive word for a toxic sentence. Toxic rows are
    deduplicated. If either class has no examples, every text is classified as clean. The classifier
    has no label votes, so a single flagged span always makes a text toxic.
    """
    cue = coalesce("cue", "sentence") if "cue" in sentences.columns else col("sentence")
    examples = sentences.select(
        "toxic", utf8("sentence").alias("sentence"), utf8(cue).alias("cue")
    )
    toxic = examples.filter("toxic = 1").distinct().orderBy(xxhash64("sentence", "cue"))
    toxic = toxic.limit(config.max_sentences).toArrow()
    clean = map_batches(
        examples.filter("toxic = 0"), _span_counts, "span binary, count bigint"
    )
    clean = clean.groupBy("span").agg(F.sum("count").alias("count"))
    clean = clean.orderBy(desc("count"), xxhash64("span")).limit(config.max_clean_spans)
    return ToxicityClassifier(_fit_multiple_instance(toxic, clean.toArrow(), config))


def toxicity(classifier: ToxicityClassifier, text: Column | str = "text") -> Column:
    """Score each full text from 0 to 1. Null texts and texts without letters or digits score 0."""
    return _apply_classifier(classifier, ToxicityClassifier.scores, "double", text)


def drop_toxic(
    documents: DataFrame, classifier: ToxicityClassifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, preserving all columns.

    Only the text is scored: null and empty texts are kept, and duplicates get the same result.
    """
    return documents.filter(toxicity(classifier) < threshold)


def _apply_classifier(
    classifier: ToxicityClassifier,
    method: Callable[[ToxicityClassifier, pa.Array], pa.Array],
    return_type: str,
    text: Column | str = "text",
) -> Column:
    broadcast_classifier = SparkSession.active().sparkContext.broadcast(classifier)

    def apply_to_block(texts: pa.Array) -> pa.Array:
        return method(broadcast_classifier.value, texts)

    return map_blocks(apply_to_block, utf8(text), return_type, _BLOCK_BYTES)


def _span_counts(batches: Batches) -> Batches:
    for batch in batches:
        counts = extract_spans(batch["sentence"])[0].value_counts()
        yield pa.record_batch(counts.flatten(), ["span", "count"])


def _fit_multiple_instance(
    toxic: pa.Table, clean: pa.Table, config: TrainingConfig
) -> KernelMachine:
    """Alternate between fitting the SVM and selecting each toxic sentence's top-scoring spans."""
    rng = np.random.default_rng(config.seed)
    spans, offsets = extract_spans(toxic["sentence"].combine_chunks())
    cues = extract_spans(toxic["cue"].combine_chunks())[0]
    encoded = pa.concat_arrays([spans, cues, *clean["span"].chunks]).dictionary_encode()
    unique_spans = encoded.dictionary
    span_ids = encoded.indices.to_numpy()
    spans, selected_ids, negatives = np.split(
        span_ids, [len(spans), len(spans) + len(cues)]
    )
    toxic_counts = np.bincount(spans, minlength=len(unique_spans))
    clean_counts = np.bincount(negatives, clean["count"].to_numpy(), len(unique_spans))
    # Spans in clean sentences are negatives, unless they are rare enough there to be label noise.
    clean_counts[toxic_counts > _OUTVOTED * clean_counts] = 0
    hard_ids = np.argsort(-clean_counts, kind="stable")[
        : min(config.hard_cases, (clean_counts > 0).sum())
    ]

    model = KernelMachine(
        SubsequenceIndex(unique_spans[:0]), np.zeros(1, np.float32), -1.0
    )
    for remaining_passes in reversed(range(config.passes)):
        positives = Counter(
            unique_spans.take(selected_ids[clean_counts[selected_ids] == 0]).to_pylist()
        )
        if not (positives and len(hard_ids)):
            break
        negatives = dict(
            zip(
                unique_spans.take(hard_ids).to_pylist(),
                clean_counts[hard_ids],
                strict=True,
            )
        )
        model = _fit_spans(positives, negatives, config, rng)
        if remaining_passes:
            margins = model.margins(unique_spans)
            candidate_margins = np.where(clean_counts, -np.inf, margins)[spans]
            max_margins = reduce_segments(
                np.maximum, candidate_margins, offsets, np.float64(0)
            )
            selected_ids = spans[
                candidate_margins == max_margins[offsets_to_segment_ids(offsets)]
            ]
            hard_ids = _mine_hard_examples(
                np.where(clean_counts, margins, -np.inf), hard_ids, config.hard_cases
            )
    return model


def _mine_hard_examples(
    margins: np.ndarray, existing_ids: np.ndarray, max_new: int
) -> np.ndarray:
    """Return the existing ids plus up to ``max_new`` top margin violators, by descending margin."""
    order = np.argsort(-margins, kind="stable")
    is_existing = np.isin(order, existing_ids)
    return order[
        is_existing | ((margins[order] > -1) & (np.cumsum(~is_existing) <= max_new))
    ]


def _fit_spans(
    positives: Counter,
    negatives: dict[bytes, float],
    config: TrainingConfig,
    rng: np.random.Generator,
) -> KernelMachine:
    """Fit the SVM on toxic and clean spans, weighted by the square root of their sentence counts."""
    top_positives = positives.most_common(config.hard_cases)
    landmarks = [span for span, _ in top_positives[: config.landmarks // 2]]
    landmarks += list(negatives)[: config.landmarks - len(landmarks)]
    examples = [(span, -1, count**0.5) for span, count in negatives.items()]
    for span, count in top_positives:
        copies = range(config.disguises * round(count**0.5))
        examples += [
            (span, 1, count**0.5),
            *((_perturb_span(span, rng), 1, 0.1) for _ in copies),
        ]
    spans, labels, weights = zip(*examples, strict=True)
    return NystromFeatureMap(pa.array(landmarks, pa.binary())).fit(
        pa.array(spans, pa.binary()), np.array(labels), config.cost * np.array(weights)
    )


def _perturb_span(span: bytes, rng: np.random.Generator) -> bytes:
    """Duplicate one byte of the span, or insert a random letter or digit."""
    position = rng.integers(1, max(len(span), 2))
    alphabet = (string.ascii_lowercase + string.digits).encode()
    inserted_byte = (
        span[position - 1]
        if rng.random() < 0.3
        else alphabet[rng.integers(len(alphabet))]
    )
    return span[:position] + bytes([inserted_byte]) + span[position:]
