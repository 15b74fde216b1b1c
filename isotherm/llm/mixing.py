"""Corpus resampling to match a target token distribution across domains.

A classifier gives each document a posterior over the domains. A document's sampling rate is its
expected number of copies. Rates are fitted by projected gradient descent to minimize the squared
error between each domain's expected and target token counts. Tokens are words in this module.

A document's gradient is its posterior times one small shared vector, so rates are never stored:
tasks replay the previous steps, and only per-domain totals are collected.
"""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    array_repeat,
    col,
    explode,
    floor,
    get,
    lit,
    map_from_arrays,
    shiftrightunsigned,
    xxhash64,
)

from isotherm.llm.corpus import unique_column_name
from isotherm.llm.domains import DomainClassifier
from isotherm.llm.tasks import Batches, map_blocks, sum_over_tasks, utf8
from isotherm.llm.words import Words
from isotherm.sources.scratch import MaterializationScope

log = logging.getLogger(__name__)

# Maps the available token counts per domain to target token counts per domain.
Targets = Callable[[Mapping[str, float]], Mapping[str, float]]

_MEMBERSHIP_SCHEMA = "n_tokens bigint, posterior array<double>, rate double"
# Regularization that keeps the steps finite when the classifier cannot distinguish two domains.
_RIDGE = 1e-3


def weighted_targets(
    weights: Mapping[str, float], total_tokens: float | None = None
) -> Targets:
    """Allocate ``total_tokens`` (by default the corpus total) in proportion to ``weights``."""
    if min(weights.values(), default=0) < 0 or not sum(weights.values()) > 0:
        raise ValueError("weights cannot be negative, and one must be positive")

    def compute_targets(available: Mapping[str, float]) -> dict[str, float]:
        total = sum(available.values()) if total_tokens is None else total_tokens
        return {
            name: total * weight / sum(weights.values())
            for name, weight in weights.items()
        }

    return compute_targets


def temperature_scaled_targets(
    exponent: float, factors: Mapping[str, float], share: float | None = 1.0
) -> Targets:
    """Weight each domain by its size raised to ``exponent`` (below 1), times its optional factor.

    The targets sum to ``share`` of the corpus's tokens. If ``share`` is None, they sum to the
    largest total that needs no upsampling, so no domain's target exceeds its available tokens.
    """

    def compute_targets(available: Mapping[str, float]) -> Mapping[str, float]:
        weights = {
            name: size**exponent * factors.get(name, 1)
            for name, size in available.items()
        }
        if not any(weights.values()):
            return {}
        if share is None:
            scale = min(
                available[name] / weight for name, weight in weights.items() if weight
            )
            return weighted_targets(weights, scale * sum(weights.values()))(available)
        return weighted_targets(weights, share * sum(available.values()))(available)

    return compute_targets


@dataclass(frozen=True)
class Mixture:
    """The gradient steps that define sampling rates, and the resulting token counts per domain."""

    classifier: DomainClassifier
    max_rate: float
    first_rate: float = 1.0
    steps: tuple[np.ndarray, ...] = ()
    target_tokens: Mapping[str, float] | None = None
    expected_tokens: Mapping[str, float] | None = None
    meets_targets: bool = True

    def rates(self, posteriors: np.ndarray) -> np.ndarray:
        """Replay accelerated gradient descent, clipping rates to their bounds after each step."""
        rates = prev_rates = np.full(
            len(posteriors), min(self.first_rate, self.max_rate)
        )
        for step_number, step in enumerate(self.steps):
            lookahead = rates + _momentum(step_number) * (rates - prev_rates)
            prev_rates = rates
            rates = np.clip(lookahead - posteriors @ step, 0, self.max_rate)
        return rates

    def membership(self) -> Column:
        """Return a struct of each text's ``n_tokens``, domain ``posterior`` and ``rate``."""

        def score_block(texts: pa.Array) -> pa.Array:
            posteriors = self.classifier.posteriors(texts)
            offsets = np.arange(len(texts) + 1) * posteriors.shape[1]
            posterior_lists = pa.ListArray.from_arrays(offsets, posteriors.ravel())
            columns = [Words(texts).counts(), posterior_lists, self.rates(posteriors)]
            return pa.StructArray.from_arrays(
                columns, ["n_tokens", "posterior", "rate"]
            )

        return map_blocks(score_block, utf8(), _MEMBERSHIP_SCHEMA)


def fit_mixture(
    documents: DataFrame,
    classifier: DomainClassifier,
    targets: Targets,
    max_rate: float = 4.0,
    tolerance: float = 1e-3,
    max_steps: int = 100,
) -> Mixture:
    """Fit sampling rates between 0 and ``max_rate`` over all documents.

    The targets are met when no domain's error exceeds ``tolerance`` times the total target. Missing
    targets default to 0. If the targets are infeasible, descent runs until the totals converge or
    ``max_steps`` is reached, and ``meets_targets`` is False. With no domains or no tokens, every
    rate is ``min(1, max_rate)``.
    """
    mixture = Mixture(classifier, float(max_rate))
    domains = classifier.domains
    if not domains:
        return mixture
    with MaterializationScope(documents.sparkSession) as scope:
        memberships = documents.select(mixture.membership().alias("member"))
        memberships = scope.store(
            memberships.select("member.n_tokens", "member.posterior")
        )
        overlap = _token_totals(
            memberships, lambda posteriors: posteriors, len(domains), len(domains)
        )
        available = overlap.sum(axis=1)
        if not available.any():
            return mixture
        domain_targets = targets(dict(zip(domains, available.tolist(), strict=True)))
        if unknown := sorted(set(domain_targets) - set(domains)):
            raise ValueError(f"the classifier does not know the domain {unknown[0]!r}")
        target_totals = np.array([domain_targets.get(name, 0.0) for name in domains])

        # Weight errors by the inverse domain overlap, and rates by their token counts. A step size
        # of 1 is then stable, and one step is enough if no rate is clipped.
        preconditioner = np.linalg.pinv(
            overlap + _RIDGE * np.diag(available), hermitian=True
        )
        mixture = replace(
            mixture,
            first_rate=min(target_totals.sum() / available.sum(), mixture.max_rate),
        )
        totals = prev_totals = mixture.first_rate * available
        abs_tolerance = tolerance * target_totals.sum()
        while (
            np.abs(totals - target_totals).max() > abs_tolerance
            and len(mixture.steps) < max_steps
        ):
            lookahead = totals + _momentum(len(mixture.steps)) * (totals - prev_totals)
            mixture = replace(
                mixture,
                steps=(*mixture.steps, preconditioner @ (lookahead - target_totals)),
            )
            prev_totals, totals = (
                totals,
                _token_totals(memberships, mixture.rates, len(domains), 1).ravel(),
            )
            if (
                np.abs(np.append(totals - prev_totals, totals - lookahead)).max()
                <= abs_tolerance / 10
            ):
                break

    target, expected = (
        dict(zip(domains, sums.tolist(), strict=True))
        for sums in (target_totals, totals)
    )
    meets_targets = bool(np.abs(totals - target_totals).max() <= abs_tolerance)
    if not meets_targets:
        log.warning(
            "the mixture expects the tokens %s, but the targets are %s",
            expected,
            target,
        )
    return replace(
        mixture,
        target_tokens=target,
        expected_tokens=expected,
        meets_targets=meets_targets,
    )


def sampling_plan(documents: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, top ``domain``, ``posterior`` and ``rate``.

    ``copies`` is the rate stochastically rounded using a hash of the id and text, so duplicate rows
    get the same value. Ties between domains go to the first by name. A null or empty text has zero
    tokens and gets the posterior and rate of a text with no features. Other columns are ignored.
    """
    domain_names = lit(list(mixture.classifier.domains)).cast("array<string>")
    memberships = documents.select(
        "doc_id",
        mixture.membership().alias("member"),
        _deterministic_uniform(seed).alias("draw"),
    )
    posterior = col("member.posterior")
    rate = col("member.rate")
    argmax_position = array_position(posterior, array_max(posterior)).cast("int")
    return memberships.select(
        "doc_id",
        "member.n_tokens",
        get(domain_names, argmax_position - 1).alias("domain"),
        map_from_arrays(domain_names, posterior).alias("posterior"),
        rate,
        floor(rate + col("draw")).alias("copies"),
    )


def resample(documents: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Replicate or drop rows according to ``sampling_plan``, with all columns and no shuffle."""
    copies = floor(mixture.membership().rate + _deterministic_uniform(seed)).cast("int")
    copy_col = unique_column_name(documents, "copy")
    return documents.withColumn(copy_col, explode(array_repeat(lit(0), copies))).drop(
        copy_col
    )


def _momentum(step_number: int) -> float:
    return max(step_number - 1, 0) / (step_number + 2)


def _deterministic_uniform(seed: int) -> Column:
    """Return a hash-based uniform value in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 32) / 2.0**32


def _token_totals(
    memberships: DataFrame,
    weight_fn: Callable[[np.ndarray], np.ndarray],
    num_domains: int,
    num_weights: int,
) -> np.ndarray:
    """Return weighted token totals, with a row per domain and a column per ``weight_fn`` output."""

    def sum_partition(batches: Batches) -> np.ndarray:
        totals = np.zeros((num_domains, num_weights))
        for batch in batches:
            posteriors = (
                batch["posterior"].flatten().to_numpy().reshape(-1, num_domains)
            )
            totals += (posteriors.T * batch["n_tokens"].to_numpy()) @ weight_fn(
                posteriors
            ).reshape(-1, num_weights)
        return totals.ravel()

    return sum_over_tasks(
        memberships, sum_partition, num_domains * num_weights
    ).reshape(num_domains, num_weights)
