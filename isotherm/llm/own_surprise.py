"""In-sample Kneser-Ney surprisal for each text, computed without materializing the model.

With a large vocabulary most n-grams occur once, so the materialized shards of ``ngram_model``,
their replicas and the lookups would each be as large as the corpus. Instead, an initial pass keeps
only the global counts. Each n-gram occurrence is then shuffled to its pivot's shard with its text's
row ID, and the shard scores the n-grams it has just counted. Each pass handles a subset of shards.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id

from isotherm.llm import parcels
from isotherm.llm.arrays import (
    binary_array,
    iter_blocks,
    sizes_to_offsets,
    flat_bytes,
    reduce_segments,
)
from isotherm.llm.kneser_ney import (
    NgramPacking,
    surprisals_from_counts,
    discounts,
    unigram_probabilities,
)
from isotherm.llm.ngram_model import (
    ORDER,
    ShardLayout,
    add_up,
    group_by_recipient,
    count_partition_ngrams,
    coalesce_batches,
    iter_shard_levels,
    assign_pivots_to_shards,
    get_sender_id,
)
from isotherm.llm.tasks import Batches, map_batches, sha256
from isotherm.operators.rows import union_dataframes
from isotherm.sources.scratch import (
    MaterializationScope,
    materialize,
    short_lived_shuffles,
)

# Discount estimation needs the counts of counts below this value.
_HISTOGRAM_BINS = 5
# The global count vector is aggregated in slices of this length.
_SLOTS_PER_RECIPIENT = 1 << 16
# Sentinel sender ID for the message that maps row IDs to text digests.
_DIGEST_INDEX_MARKER = -1
_DIGEST_INTEGERS = 4

Tokenize = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def compute_in_sample_surprisals(
    texts: DataFrame,
    tokenize: Tokenize,
    pivot_counts: np.ndarray,
    order: int = ORDER,
    layout: ShardLayout = ShardLayout(),
    token_penalties: Sequence[int] = (),
) -> DataFrame:
    """Fit an unpruned model on all rows of one binary column and score each distinct text.

    The materialized result has each text's ``sha256`` as ``digest`` and the fixed-point surprisal
    of its tokens and end marker as ``steps``. ``pivot_counts`` (how often each token is a pivot)
    only balances shards. ``token_penalties[i]``, if given, is added per occurrence of token ``i``.
    """
    if order < 2:
        raise ValueError("the order must be at least 2")
    spark = texts.sparkSession
    broadcast = texts.sparkSession.sparkContext.broadcast
    packing = NgramPacking(len(pivot_counts), order)
    pivot_to_shard = broadcast(assign_pivots_to_shards(pivot_counts, layout)[0])
    with short_lived_shuffles(spark), MaterializationScope(spark) as scope:
        continuation_counts, discounts_by_order = _compute_smoothing_stats(
            texts, tokenize, packing, pivot_to_shard
        )
        unigrams = broadcast(
            unigram_probabilities(continuation_counts, discounts_by_order[0])
        )
        token_penalties = np.array([*token_penalties, 0], np.int64)
        shard_passes = [
            _ShardPass(
                pass_index,
                layout.waves,
                tokenize,
                packing,
                pivot_to_shard,
                unigrams,
                discounts_by_order[1:],
                token_penalties,
            )
            for pass_index in range(layout.waves)
        ]
        partial_sums = union_dataframes(
            scope.store(shard_pass.surprises(texts)) for shard_pass in shard_passes
        )
        return materialize(
            partial_sums.groupBy("digest").agg(F.sum("steps").alias("steps"))
        )


def _compute_smoothing_stats(
    texts: DataFrame,
    tokenize: Tokenize,
    packing: NgramPacking,
    pivot_to_shard: Broadcast,
) -> tuple[np.ndarray, list[tuple[float, ...]]]:
    """Return each token's continuation count and the discounts for each order starting at 1."""
    vocabulary_size = packing.vocabulary_size

    def count_shard(messages: pa.Table) -> pa.Table:
        # The count vector has one slot per token, followed by each order's histogram bins.
        histograms = []
        for _, ngrams, counts in iter_shard_levels(messages, packing):
            histograms.insert(0, _counts_of_counts(counts))
            continuations = packing.tokens(ngrams, 0)
        tokens, slot_counts = np.unique_counts(continuations)
        slots = np.append(
            tokens, vocabulary_size + np.arange(len(histograms) * _HISTOGRAM_BINS)
        )
        slot_counts = np.concatenate([slot_counts, *histograms])
        slices = parcels.iter_recipient_slices(slots // _SLOTS_PER_RECIPIENT)
        return parcels.build_messages(
            0,
            {
                recipient: parcels.pack(slots[segment], slot_counts[segment])
                for recipient, segment in slices
            },
        )

    messages = count_partition_ngrams(
        texts, lambda block: packing.ngrams(*tokenize(block)), packing, pivot_to_shard
    )
    shard_counts = group_by_recipient(messages).applyInArrow(
        count_shard, parcels.MESSAGE_SCHEMA
    )
    totals = group_by_recipient(shard_counts).applyInArrow(
        add_up, "row bigint, steps bigint"
    )
    slots, slot_counts = map(np.asarray, totals.toArrow())
    global_counts = np.zeros(
        vocabulary_size + (packing.order - 1) * _HISTOGRAM_BINS, np.int64
    )
    global_counts[slots] = slot_counts
    histograms = _counts_of_counts(global_counts[:vocabulary_size]), *global_counts[
        vocabulary_size:
    ].reshape(-1, _HISTOGRAM_BINS)
    return global_counts[:vocabulary_size], [
        discounts(dict(enumerate(histogram.tolist()))) for histogram in histograms
    ]


def _counts_of_counts(counts: np.ndarray) -> np.ndarray:
    return np.bincount(counts[counts < _HISTOGRAM_BINS], minlength=_HISTOGRAM_BINS)


@dataclass(frozen=True)
class _ShardPass:
    """One scoring pass over the shards where ``shard_id % waves == remainder``."""

    remainder: int
    waves: int
    tokenize: Tokenize
    packing: NgramPacking
    shard_of: Broadcast
    unigrams: Broadcast
    discounts: list[tuple[float, ...]]
    added: np.ndarray

    def surprises(self, texts: DataFrame) -> DataFrame:
        """Return the partial surprisal (``steps``) per ``digest`` from this pass's shards."""
        texts = texts.select(texts[0].alias("text"), sha256(texts[0]).alias("digest"))
        # Sort so that row IDs are deterministic across task retries.
        texts = texts.sortWithinPartitions("digest")
        texts = texts.withColumn("row", monotonically_increasing_id())
        requests = group_by_recipient(
            map_batches(texts, self._send, parcels.MESSAGE_SCHEMA)
        )
        responses = group_by_recipient(
            requests.applyInArrow(
                lambda messages: self._answer(messages), parcels.MESSAGE_SCHEMA
            )
        )
        return responses.applyInArrow(
            _sum_surprisal_by_text, "digest binary, steps bigint"
        ).distinct()

    def _send(self, batches: Batches) -> Batches:
        for texts in coalesce_batches(batches):
            row_ids = texts["row"].to_numpy()
            digests = flat_bytes(texts["digest"].combine_chunks())[0].view(np.int64)
            digest_index = parcels.pack(
                row_ids, *digests.reshape(-1, _DIGEST_INTEGERS).T
            )
            yield from parcels.build_messages(
                _DIGEST_INDEX_MARKER, {get_sender_id(row_ids): digest_index}
            ).to_batches()
            yield from parcels.build_messages(
                get_sender_id(row_ids), self._pack(texts, row_ids[0])
            ).to_batches()

    def _pack(self, texts: pa.Table, first_row_id: np.int64) -> dict[int, bytes]:
        """Serialize each shard's n-grams in text order, so delta-encoded row IDs stay small."""
        packing = self.packing
        pivot_to_shard = self.shard_of.value
        tokens = []
        lengths = []
        pivot_in_pass = pivot_to_shard % self.waves == self.remainder
        for block in (
            block for chunk in texts["text"].chunks for block in iter_blocks(chunk)
        ):
            block_tokens, offsets = self.tokenize(block)
            ngrams = packing.ngrams(block_tokens, offsets)
            offsets = offsets + np.arange(len(offsets))
            ngram_in_pass = pivot_in_pass[packing.tokens(ngrams, 1)]
            tokens.append(packing.split(ngrams.compress(ngram_in_pass, axis=1)))
            lengths.append(reduce_segments(np.add, ngram_in_pass, offsets, np.int64(0)))
        tokens = np.hstack(tokens)
        text_indices = np.arange(len(texts), dtype=np.int32).repeat(
            np.concatenate(lengths)
        )
        shard_ids = pivot_to_shard[tokens[1]].astype(
            np.min_scalar_type(pivot_to_shard[-1])
        )
        sort_indices = np.argsort(shard_ids, kind="stable")
        payloads = {}
        for shard_id, segment in parcels.iter_recipient_slices(shard_ids[sort_indices]):
            row_deltas = np.diff(text_indices[sort_indices[segment]], prepend=0)
            packed = parcels.pack_small(
                row_deltas, *tokens.take(sort_indices[segment], axis=1)
            )
            payloads[shard_id] = first_row_id.tobytes() + packed
        return payloads

    def _answer(self, arrived: pa.Table) -> pa.Table:
        """Build a response for each sender with this shard's surprisal sum per text."""
        digest_indexes, requests = _split_digest_indexes(arrived)
        responses = [digest_indexes]
        if len(requests):
            ngrams, text_segments = self._unpack(requests)
            surprisals = surprisals_from_counts(
                ngrams, self.unigrams.value, self.discounts, self.packing
            )
            surprisals += self.added.take(self.packing.tokens(ngrams, 0), mode="clip")
            for sender, (row_ids, offsets) in zip(
                requests["sender"].to_pylist(), text_segments, strict=True
            ):
                sender_surprisals, surprisals = np.split(surprisals, offsets[-1:])
                sums = parcels.pack(
                    row_ids, np.add.reduceat(sender_surprisals, offsets[:-1])
                )
                responses.append(parcels.build_messages(0, {sender: sums}))
        return pa.concat_tables(responses)

    def _unpack(
        self, requests: pa.Table
    ) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        """Return a shard's n-gram occurrences and each message's row IDs and n-gram offsets."""
        ngrams, text_segments = [], []
        for payload in (scalar.as_py() for scalar in requests["content"]):
            first_row_id = np.frombuffer(payload, np.int64, 1)
            columns = parcels.unpack_small(
                payload[first_row_id.nbytes :], self.packing.order + 1
            )
            row_ids, lengths = np.unique_counts(
                first_row_id + columns[0].cumsum(dtype=np.int64)
            )
            ngrams.append(self.packing.join(columns[1:]))
            text_segments.append((row_ids, sizes_to_offsets(lengths)))
        return np.hstack(ngrams), text_segments


def _split_digest_indexes(arrived: pa.Table) -> tuple[pa.Table, pa.Table]:
    is_digest_index = arrived["sender"].to_numpy() == _DIGEST_INDEX_MARKER
    return arrived.filter(is_digest_index), arrived.filter(~is_digest_index)


def _sum_surprisal_by_text(arrived: pa.Table) -> pa.Table:
    """Return the ``digest`` and total surprisal (``steps``) for each of a sender's texts."""
    digest_indexes, responses = _split_digest_indexes(arrived)
    payloads = digest_indexes["content"].to_pylist()
    digest_index = np.hstack(
        [parcels.unpack(payload, 1 + _DIGEST_INTEGERS) for payload in payloads]
    )
    digest_index = digest_index[:, np.argsort(digest_index[0])]
    surprisals = np.zeros(digest_index.shape[1], np.int64)
    for payload in responses["content"]:
        row_ids, sums = parcels.unpack(payload.as_py(), 2)
        surprisals[np.searchsorted(digest_index[0], row_ids)] += sums
    digests = binary_array(
        digest_index[1:].T.ravel(), _DIGEST_INTEGERS * np.arange(len(surprisals) + 1)
    )
    return pa.table({"digest": digests, "steps": surprisals})
