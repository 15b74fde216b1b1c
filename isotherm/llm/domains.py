"""Predict the domain probabilities of a text from its hashed byte bigrams."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from isotherm.llm.arrays import binary_array, flat_bytes, mix64
from isotherm.llm.labelled import sample_per_label, join_texts
from isotherm.llm.tasks import map_blocks, utf8

MAX_EXAMPLES = 1000
FEATURES = 1024

_BYTE_PAIR_TO_FEATURE = (mix64(np.arange(1 << 16, dtype=np.uint64)) % FEATURES).astype(
    np.int16
)
_NUM_ITERATIONS = 30


@dataclass(frozen=True)
class DomainClassifier:
    """Multinomial logistic regression, with a column of ``weights`` for each of the ``domains``."""

    domains: tuple[str, ...]
    weights: np.ndarray
    bias: np.ndarray

    def posteriors(self, texts: pa.Array) -> np.ndarray:
        """Return a row of domain probabilities for each text in a block."""
        return _softmax(_extract_features(texts) @ self.weights + self.bias)


def fit_domain_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    l2_reg: float = 0.01,
) -> DomainClassifier:
    """Train a classifier from ``labels``, which map some ``doc_id`` values to a ``domain``.

    At most ``max_examples`` per domain are sampled on average. Only their features (2 KB per text,
    regardless of length) are collected to the driver. Null domains, null ids and ids with no
    matching document are skipped. With no examples, the classifier has no domains.
    """
    sample = sample_per_label(labels, "domain", max_examples)

    def pack_features(texts: pa.Array) -> pa.Array:
        features_fp16 = _extract_features(texts).astype(np.float16)
        return binary_array(features_fp16.ravel(), np.arange(len(texts) + 1) * FEATURES)

    packed = map_blocks(pack_features, utf8(), "binary").alias("features")
    examples = join_texts(sample, documents).select(
        col("domain").cast("string"), packed
    )
    examples = examples.toArrow().sort_by(
        [("domain", "ascending"), ("features", "ascending")]
    )
    if not len(examples):
        return DomainClassifier((), np.zeros((FEATURES, 0)), np.zeros(0))
    features = flat_bytes(examples["features"].combine_chunks())[0].view(np.float16)
    domains = examples["domain"].combine_chunks().dictionary_encode()
    targets = np.eye(len(domains.dictionary), dtype=np.float32)[
        domains.indices.to_numpy()
    ]
    weights, bias = _fit_softmax(features.reshape(-1, FEATURES), targets, l2_reg)
    return DomainClassifier(tuple(domains.dictionary.to_pylist()), weights, bias)


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return square roots of hashed byte-bigram frequencies. Rows have unit L2 norm or are zero."""
    data, offsets = flat_bytes(texts)
    buckets = _BYTE_PAIR_TO_FEATURE.take(
        np.ndarray(len(data), "<u2", np.pad(data, (0, 2)), strides=1)
    )
    counts = np.zeros((len(texts), FEATURES), np.float32)
    for row in np.flatnonzero(np.diff(offsets) > 1):
        counts[row] = np.bincount(
            buckets[offsets[row] : offsets[row + 1] - 1], minlength=FEATURES
        )
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True, initial=-np.inf))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _fit_softmax(
    features: np.ndarray, targets: np.ndarray, l2_reg: float
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize L2-regularized cross-entropy.

    The gradient is preconditioned with a fixed Hessian bound (Böhning, "Multinomial logistic
    regression algorithm", 1992). With Nesterov momentum, a few dozen iterations suffice.
    """
    feature_means = features.mean(axis=0, dtype=np.float32)
    features = features - feature_means
    inv_hessian = np.linalg.inv(
        features.T @ features / 2 + l2_reg * np.eye(FEATURES, dtype="f4")
    )
    weights = prev_weights = np.zeros((FEATURES, targets.shape[1]), np.float32)
    bias = np.log(targets.mean(axis=0))
    for step in range(_NUM_ITERATIONS):
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
        errors = _softmax(features @ lookahead + bias) - targets
        prev_weights = weights
        weights = lookahead - inv_hessian @ (features.T @ errors + l2_reg * lookahead)
        bias -= 2 * errors.mean(axis=0)
    return weights.astype(np.float64), bias - feature_means @ weights
