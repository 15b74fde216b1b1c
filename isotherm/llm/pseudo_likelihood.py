"""Score documents by how well each word is predicted from its left and right context.

A document's pseudo-log-likelihood (Salazar et al., "Masked language model scoring", 2020) is the
sum of the log probabilities of its words, each masked in turn and conditioned on its context.

The network predicts a word class: the word itself for the most frequent words, otherwise its shape.
Within a shape, each word's probability is proportional to its corpus frequency.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame

from isotherm.llm.arrays import (
    SortedHashMap,
    binary_array,
    iter_blocks,
    sizes_to_offsets,
    flat_bytes,
    offsets_to_segment_ids,
    reduce_segments,
    mix64,
)
from isotherm.llm.tasks import Batches, map_blocks, sum_over_tasks, utf8
from isotherm.llm.vocabulary import (
    NUM_SHAPES,
    Vocabulary,
    choose_vocabulary,
    count_words,
    pad_with_boundaries,
    word_keys,
)
from isotherm.llm.window_network import Adagrad, WindowNetwork
from isotherm.llm.word_counts import BROADCAST_WORDS, WordCounts, broadcast_word_counts
from isotherm.llm.words import Words
from isotherm.sources.scratch import MaterializationScope, materialize

# Mini-batch size, small enough for a batch to stay in the CPU cache.
_BATCH = 1024


@dataclass(frozen=True)
class TrainingConfig:
    """Network architecture and training hyperparameters.

    The context window is ``reach`` words on each side. Words are randomly assigned to one of the
    ``passes``, so every word of every document is masked and trained on exactly once.
    """

    vocabulary_size: int = 4096
    reach: int = 2
    hidden: int = 32
    passes: int = 3
    learning_rate: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class MaskedModel:
    """A masked language model: its vocabulary, prediction network and corpus word counts."""

    vocabulary: Vocabulary
    network: WindowNetwork
    words: WordCounts


def fit_masked_model(
    documents: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    broadcast_words: int = BROADCAST_WORDS,
) -> MaskedModel:
    """Train on all documents. Null and empty texts are ignored, and duplicates count each time.

    In each pass, every task trains a local copy of the network on its partition, and the copies are
    averaged, weighted by example count. Only one set of parameters is collected or broadcast, plus
    the counts of at most ``broadcast_words`` words. That limit does not affect scores.
    """
    spark = documents.sparkSession
    word_counts = materialize(count_words(documents))
    vocabulary = choose_vocabulary(word_counts, config.vocabulary_size)
    network = WindowNetwork.untrained(
        vocabulary.counts, config.reach, config.hidden, config.seed
    )

    def tokenize_block(texts: pa.Array) -> pa.Array:
        return binary_array(*vocabulary.tokenize(texts))

    with MaterializationScope(spark) as scope:
        sequences = documents.select(
            map_blocks(tokenize_block, utf8(), "binary").alias("tokens")
        )
        sequences = scope.store(sequences)
        for pass_index in range(config.passes):
            network_broadcast = spark.sparkContext.broadcast(network)
            task = _TrainingTask(
                network_broadcast, vocabulary.token_type, config, pass_index
            )
            total = sum_over_tasks(
                sequences, task.weighted_change, len(network.parameters) + 1
            )
            network = network.with_parameters(
                network.parameters + total[1:] / max(total[0], 1)
            )
            network_broadcast.destroy()
    return MaskedModel(
        vocabulary, network, broadcast_word_counts(word_counts, broadcast_words)
    )


def score_pseudo_likelihood(documents: DataFrame, model: MaskedModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``pseudo_log_likelihood`` and ``pseudo_perplexity`` per row.

    Every word is scored, using natural logarithms. A null or empty text has no tokens, a
    log-likelihood of 0 and a null perplexity. Rows are scored independently, so identical texts get
    the same scores up to rounding. An unseen word has the probability of a word of the same shape
    seen once. Other columns are ignored.
    """
    model_broadcast = documents.sparkSession.sparkContext.broadcast(
        (model.vocabulary, model.network)
    )
    common_counts = model.words.common

    def score_block(texts: pa.Array) -> pa.Array:
        return _estimate_scores(
            Words(texts), *model_broadcast.value, common_counts.value
        )

    score = map_blocks(
        score_block, utf8(), "tokens bigint, sum double, rare array<bigint>"
    )
    scores = documents.select("doc_id", score.alias("score")).select(
        "doc_id", "score.*"
    )
    return model.words.settle(scores).selectExpr(
        "doc_id",
        "tokens AS n_tokens",
        "sum + log_counts AS pseudo_log_likelihood",
        "exp(try_divide(-(sum + log_counts), tokens)) AS pseudo_perplexity",
    )


def _estimate_scores(
    words: Words,
    vocabulary: Vocabulary,
    network: WindowNetwork,
    common_counts: SortedHashMap,
) -> pa.Array:
    """Return each text's ``tokens`` count and score ``sum``, assuming ``rare`` words occur once."""
    keys = word_keys(words).view(np.int64)
    tokens = vocabulary.tokens_of_keys(keys)
    oov_indices = np.flatnonzero(tokens < NUM_SHAPES)
    word_counts = common_counts.get(keys[oov_indices], 0)
    shape_counts = vocabulary.counts[tokens[oov_indices]]
    log_probs = np.zeros(len(keys))
    is_rare = np.zeros(len(keys), bool)
    log_probs[oov_indices] = np.log(
        np.maximum(word_counts, 1) / np.maximum(shape_counts, 1)
    )
    is_rare[oov_indices] = word_counts == 0

    sequence, positions = pad_with_boundaries(tokens, words.bounds, network.reach)
    for start in range(0, len(positions), _BATCH):
        batch_slice = slice(start, start + _BATCH)
        log_probs[batch_slice] += network.log_probabilities(
            sequence, positions[batch_slice]
        )
    sums = reduce_segments(np.add, log_probs, words.bounds, np.float64(0))
    rare = pa.ListArray.from_arrays(
        sizes_to_offsets(is_rare)[words.bounds], keys[is_rare]
    )
    return pa.StructArray.from_arrays(
        [words.counts(), sums, rare], ["tokens", "sum", "rare"]
    )


@dataclass(frozen=True)
class _TrainingTask:
    """Trains a local copy of the network on one partition for one pass."""

    start: Broadcast
    token_type: np.dtype
    training: TrainingConfig
    number: int

    def weighted_change(self, batches: Batches) -> np.ndarray:
        """Return the example count followed by the parameter deltas weighted by that count."""
        initial_network = self.start.value
        learning_rate = self.training.learning_rate / (1 + self.number)
        optimizer = Adagrad(
            initial_network.with_parameters(initial_network.parameters), learning_rate
        )
        num_examples = 0
        for block in (
            block for batch in batches for block in iter_blocks(batch.column(0))
        ):
            data, offsets = flat_bytes(block)
            tokens = data.view(self.token_type)
            offsets = offsets // self.token_type.itemsize
            sequence, positions = pad_with_boundaries(
                tokens, offsets, initial_network.reach
            )
            seed = self.training.seed, self.number, xxhash.xxh3_64_intdigest(data)
            masked_positions = np.random.default_rng(seed).permutation(
                positions[self._is_due(tokens, offsets)]
            )
            for start in range(0, len(masked_positions), _BATCH):
                optimizer.step(sequence, masked_positions[start : start + _BATCH])
            num_examples += len(masked_positions)
        return num_examples * np.append(
            1.0, optimizer.network.parameters - initial_network.parameters
        )

    def _is_due(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of this pass's words. Assignment depends on the text, not partitioning."""
        texts = np.split(tokens, offsets[1:-1])
        seeds = [xxhash.xxh3_64_intdigest(text, self.training.seed) for text in texts]
        text_indices = offsets_to_segment_ids(offsets)
        positions = (np.arange(len(tokens)) - offsets[text_indices]).view(np.uint64)
        assigned_passes = (
            mix64(np.array(seeds, np.uint64)[text_indices] + positions)
            % self.training.passes
        )
        return assigned_passes == self.number
