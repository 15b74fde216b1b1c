"""Distributed, unpruned Kneser-Ney language model trained on a full corpus.

Apart from the unigram counts, all n-grams used to predict a token share the preceding token, called
the pivot. The model is therefore sharded by pivot: each shard computes its own n-gram and
continuation counts and is self-contained.

The most frequent n-grams are broadcast with their surprisals, so most of a text is scored map-side.
The rest are shuffled to their shards. The broadcast size affects performance but never the scores.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
)

from isotherm.llm import parcels
from isotherm.llm.arrays import (
    SortedHashMap,
    iter_blocks,
    sizes_to_offsets,
    reduce_segments,
    run_starts,
    mix64,
)
from isotherm.llm.kneser_ney import (
    UNITS_PER_NAT,
    KneserNey,
    NgramLevel,
    NgramPacking,
    discounts,
    ngram_keys,
    unigram_probabilities,
)
from isotherm.llm.tasks import Batches, count_keys, map_batches
from isotherm.operators.rows import repartition_for_parallelism
from isotherm.sources.scratch import MaterializationScope, materialize

ORDER = 3

# Per text: n-gram count, total surprisal of the broadcast n-grams, and the n-grams left to look up.
ESTIMATE_SCHEMA = "struct<length: bigint, steps: bigint, rare: array<bigint>>"

# Bytes of input a task buffers before partitioning the rows into messages.
_BUFFER_BYTES = 16 << 20
# Maximum number of n-grams per message in a materialized shard.
_NGRAMS_PER_MESSAGE = 1 << 15


@dataclass(frozen=True)
class ShardLayout:
    """Settings for distributing a model across the cluster. They do not affect scores.

    At most ``broadcast_ngrams`` n-grams are broadcast, at up to 32 bytes each. Pivots are added to
    a shard until it reaches ``shard_ngrams`` n-gram occurrences, and the shard is replicated once
    per ``lookups_per_copy`` occurrences. The distinct n-grams of a single pivot must fit in a
    task's memory. In-sample scoring reads the corpus in ``waves`` passes and keeps only one pass's
    n-grams on disk at a time.
    """

    broadcast_ngrams: int = 1_000_000
    shard_ngrams: int = 1_000_000
    lookups_per_copy: int = 8_000_000
    waves: int = 2


@dataclass(frozen=True)
class Sharding:
    """Shared model parameters, the pivot-to-shard mapping, and each shard's replica offsets."""

    packing: NgramPacking
    unigrams: Broadcast
    discounts: list[tuple[float, ...]]
    shard_of: Broadcast
    copies: np.ndarray

    def pack_lookups(self, batches: Batches) -> Batches:
        """Pack each ``row``'s ``rare`` n-grams into messages for one replica of each shard."""
        for texts in coalesce_batches(batches):
            rare = texts["rare"].combine_chunks()
            row_ids = texts["row"].to_numpy()
            sender = get_sender_id(row_ids)
            width = self.packing.width
            ngrams = rare.flatten().to_numpy().reshape(-1, width).T
            row_ids = row_ids.repeat(rare.value_lengths().to_numpy() // width)
            replica_ids = self.copies[:-1] + sender % np.diff(self.copies)
            shard_ids = self.shard_of.value[self.packing.tokens(ngrams, 1)]
            yield from _build_ngram_messages(
                sender, replica_ids[shard_ids], ngrams, row_ids
            )

    def common(self, shard: pa.Table, min_count: int) -> pa.Table:
        """Return ``key`` and surprisal (``steps``) of n-grams seen at least ``min_count`` times."""
        ngrams, orders, counts = columns = _unpack_shard(shard["content"], self.packing)
        ngrams = ngrams[:, (orders == self.packing.order) & (counts >= min_count)]
        return pa.table(
            {
                "key": ngram_keys(ngrams),
                "steps": self._model(*columns).surprises(ngrams),
            }
        )

    def answer(self, shard: pa.Table, lookups: pa.Table) -> pa.Table:
        """Build a response for each sender with this shard's surprisal sum per row."""
        model = self._model(*_unpack_shard(shard["content"], self.packing))
        responses = [parcels.build_messages(0, {})]
        for sender, payload in zip(
            lookups["sender"].to_pylist(), lookups["content"], strict=True
        ):
            request = parcels.unpack(payload.as_py(), self.packing.width + 1)
            sums = parcels.pack(
                *_sum_by_row(request[-1], model.surprises(request[:-1]))
            )
            responses.append(parcels.build_messages(0, {sender: sums}))
        return pa.concat_tables(responses)

    def _model(
        self, ngrams: np.ndarray, orders: np.ndarray, counts: np.ndarray
    ) -> KneserNey:
        levels = [
            NgramLevel(
                ngrams[:, orders == order],
                counts[orders == order],
                level_discounts,
                self.packing,
            )
            for order, level_discounts in enumerate(self.discounts[1:], 2)
        ]
        return KneserNey(self.packing, self.unigrams.value, levels)


@dataclass(frozen=True)
class CommonNgrams:
    """Broadcast surprisal lookup table for the most frequent n-grams."""

    surprises: Broadcast
    packing: NgramPacking

    def estimate(self, tokens: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Return an ``ESTIMATE_SCHEMA`` struct per text, covering its tokens and end marker."""
        ngrams = self.packing.ngrams(tokens, offsets)
        offsets = offsets + np.arange(len(offsets))
        surprisals = self.surprises.value.get(ngram_keys(ngrams), -1)
        common_sums = reduce_segments(
            np.add, np.maximum(surprisals, 0), offsets, np.int64(0)
        )
        rare_offsets = len(ngrams) * sizes_to_offsets(surprisals < 0)[offsets]
        rare = pa.ListArray.from_arrays(
            rare_offsets, ngrams[:, surprisals < 0].T.ravel()
        )
        columns = {"length": np.diff(offsets), "steps": common_sums, "rare": rare}
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))


@dataclass(frozen=True)
class NgramModel:
    """Scores texts in two phases: ``common.estimate`` map-side, then ``settle`` on the shards."""

    common: CommonNgrams
    sharding: Sharding
    shards: DataFrame

    def settle(self, texts: DataFrame) -> DataFrame:
        """Replace ``estimate`` with the mean surprisal in nats (``surprise``) and materialize."""
        replica_offsets = lit(self.sharding.copies.tolist())
        shard_id = col("recipient")
        replica_ids = explode(
            sequence(replica_offsets[shard_id], replica_offsets[shard_id + 1] - 1)
        )
        with MaterializationScope(texts.sparkSession) as scope:
            passthrough = struct(*texts.drop("estimate").columns).alias("own")
            row_id = monotonically_increasing_id().alias("row")
            texts = scope.store(
                texts.select(passthrough, "estimate").select("*", row_id)
            )
            rare_ngrams = texts.select("row", "estimate.rare")
            lookups = map_batches(
                rare_ngrams, self.sharding.pack_lookups, parcels.MESSAGE_SCHEMA
            )
            shards = group_by_recipient(
                self.shards.withColumn("recipient", replica_ids)
            )
            score_lookups = self.sharding.answer
            responses = shards.cogroup(group_by_recipient(lookups)).applyInArrow(
                lambda shard, lookups: score_lookups(shard, lookups),
                parcels.MESSAGE_SCHEMA,
            )
            responses = group_by_recipient(responses).applyInArrow(
                add_up, "row bigint, steps bigint"
            )
            total_surprisal = col("estimate.steps") + coalesce("steps", lit(0))
            mean_surprisal = (
                total_surprisal / col("estimate.length") / UNITS_PER_NAT
            ).alias("surprise")
            return materialize(
                texts.join(responses, "row", "left").select("own.*", mean_surprisal)
            )


def fit_ngram_model(
    texts: DataFrame,
    tokenize: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
    vocabulary_size: int,
    order: int = ORDER,
    layout: ShardLayout = ShardLayout(),
    pivot_counts: np.ndarray | None = None,
) -> NgramModel:
    """Fit a model on one binary column. ``tokenize`` maps a block to tokens and text offsets.

    ``pivot_counts`` (how often each token is a pivot) only balances shards. Pass it to save a scan.
    """
    if order < 2:
        raise ValueError("the order must be at least 2")
    broadcast = texts.sparkSession.sparkContext.broadcast
    packing = NgramPacking(vocabulary_size, order)

    def extract_ngrams(block: pa.Array) -> np.ndarray:
        return packing.ngrams(*tokenize(block))

    def extract_continuations(payloads: pa.Array) -> np.ndarray:
        ngrams, orders, _ = _unpack_shard(payloads, packing)
        return packing.tokens(ngrams[:, orders == 2], 0)

    if pivot_counts is None:
        pivot_counts = _count_tokens(
            texts,
            lambda block: packing.tokens(extract_ngrams(block), 1),
            vocabulary_size,
        )
    pivot_to_shard, replica_offsets = assign_pivots_to_shards(pivot_counts, layout)
    pivot_to_shard = broadcast(pivot_to_shard)
    shards = materialize(
        _count_shard_ngrams(texts, extract_ngrams, packing, pivot_to_shard)
    )

    continuation_counts = _count_tokens(
        shards.select("content"), extract_continuations, vocabulary_size
    )
    histograms = [
        dict(zip(*np.unique_counts(continuation_counts), strict=True)),
        *_compute_count_histograms(shards, packing),
    ]
    discounts_by_order = [discounts(histogram) for histogram in histograms]
    min_count = _find_count_threshold(histograms[-1], layout.broadcast_ngrams)
    unigrams = broadcast(
        unigram_probabilities(continuation_counts, discounts_by_order[0])
    )
    sharding = Sharding(
        packing, unigrams, discounts_by_order, pivot_to_shard, replica_offsets
    )

    common_ngrams = group_by_recipient(shards).applyInArrow(
        lambda shard: sharding.common(shard, min_count), "key bigint, steps bigint"
    )
    surprisals = broadcast(SortedHashMap(*map(np.asarray, common_ngrams.toArrow())))
    return NgramModel(CommonNgrams(surprisals, packing), sharding, shards)


def _count_tokens(
    df: DataFrame,
    extract_tokens: Callable[[pa.Array], np.ndarray],
    vocabulary_size: int,
) -> np.ndarray:
    """Count the tokens extracted from one binary column, indexed by token ID."""
    tokens, token_counts = map(np.asarray, count_keys(df, extract_tokens).toArrow())
    counts = np.zeros(vocabulary_size, np.int64)
    counts[tokens] = token_counts
    return counts


def count_partition_ngrams(
    texts: DataFrame,
    extract_ngrams: Callable[[pa.Array], np.ndarray],
    packing: NgramPacking,
    pivot_to_shard: Broadcast,
) -> DataFrame:
    """Pre-aggregate n-gram counts in each partition and pack them into messages for the shards."""

    def count_partition(batches: Batches) -> Batches:
        for table in coalesce_batches(batches):
            ngram_blocks = (
                extract_ngrams(block)
                for chunk in table.column(0).chunks
                for block in iter_blocks(chunk)
            )
            ngrams, counts = _aggregate_ngram_counts(np.hstack(list(ngram_blocks)))
            yield from _build_ngram_messages(
                0, pivot_to_shard.value[packing.tokens(ngrams, 1)], ngrams, counts
            )

    return map_batches(texts, count_partition, parcels.MESSAGE_SCHEMA)


def iter_shard_levels(
    messages: pa.Table, packing: NgramPacking
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield a shard's ``(order, ngrams, counts)`` from the highest order down to 2."""
    columns = _concat_payloads(messages["content"], packing.width + 1)
    ngrams, counts = _aggregate_ngram_counts(columns[:-1], columns[-1])
    del columns
    for order in range(packing.order, 1, -1):
        if order < packing.order:
            # Lower orders use continuation counts: the number of distinct preceding tokens.
            ngrams, counts = _aggregate_ngram_counts(packing.suffixes(ngrams, order))
        yield order, ngrams, counts


def _count_shard_ngrams(
    texts: DataFrame,
    extract_ngrams: Callable[[pa.Array], np.ndarray],
    packing: NgramPacking,
    pivot_to_shard: Broadcast,
) -> DataFrame:
    """Return messages holding each shard's n-grams of order 2 and up, with orders and counts."""

    def count_shard(messages: pa.Table) -> pa.Table:
        shard_id = messages["recipient"][0].as_py()
        output_messages = []
        for order, ngrams, counts in iter_shard_levels(messages, packing):
            columns = *ngrams, np.full(len(counts), order), counts
            for start in range(0, len(counts), _NGRAMS_PER_MESSAGE):
                chunks = (
                    column[start : start + _NGRAMS_PER_MESSAGE] for column in columns
                )
                output_messages.append(
                    parcels.build_messages(0, {shard_id: parcels.pack(*chunks)})
                )
        return pa.concat_tables(output_messages)

    messages = count_partition_ngrams(texts, extract_ngrams, packing, pivot_to_shard)
    return group_by_recipient(messages).applyInArrow(
        count_shard, parcels.MESSAGE_SCHEMA
    )


def _compute_count_histograms(
    shards: DataFrame, packing: NgramPacking
) -> list[dict[int, int]]:
    """Return a count histogram per order from 2, with counts truncated to four significant bits."""
    num_levels = packing.order - 1

    def encode_histogram_keys(payloads: pa.Array) -> np.ndarray:
        _, orders, counts = _unpack_shard(payloads, packing)
        shift = np.maximum(np.frexp(counts)[1] - 4, 0)
        return (counts >> shift << shift) * num_levels + orders - 2

    histograms = [{} for _ in range(num_levels)]
    for key, num_ngrams in count_keys(
        shards.select("content"), encode_histogram_keys
    ).collect():
        histograms[key % num_levels][key // num_levels] = num_ngrams
    return histograms


def _find_count_threshold(histogram: dict[int, int], capacity: int) -> int:
    """Return the lowest count threshold that selects at most ``capacity`` n-grams."""
    min_count = 2 * max(histogram, default=0)
    for count in sorted(histogram, reverse=True):
        capacity -= histogram[count]
        if capacity >= 0:
            min_count = count
    return min_count


def assign_pivots_to_shards(
    pivot_counts: np.ndarray, layout: ShardLayout
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pivot-to-shard mapping and the recipient ID offsets of each shard's replicas."""
    pivot_to_shard = (
        np.cumsum(
            run_starts(sizes_to_offsets(pivot_counts)[:-1] // layout.shard_ngrams)
        )
        - 1
    )
    shard_sizes = np.bincount(pivot_to_shard, pivot_counts).astype(np.int64)
    return pivot_to_shard.astype(np.int32), sizes_to_offsets(
        1 + shard_sizes // layout.lookups_per_copy
    )


def get_sender_id(row_ids: np.ndarray) -> int:
    """Return an ID for routing responses. Colliding senders are simply aggregated in one group."""
    return int(mix64(row_ids[:1].view(np.uint64))[0] >> 33)


def group_by_recipient(messages: DataFrame) -> GroupedData:
    """Group messages by recipient, repartitioning to use all cores."""
    return repartition_for_parallelism(messages, "recipient").groupBy("recipient")


def coalesce_batches(batches: Batches) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables large enough to fill messages."""
    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(buffered.nbytes for buffered in buffer) >= _BUFFER_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _build_ngram_messages(
    sender: int, recipients: np.ndarray, ngrams: np.ndarray, *extra_columns: np.ndarray
) -> Iterable[pa.RecordBatch]:
    """Build one message per recipient with its n-grams in ascending order and any extra columns."""
    # Downcast because NumPy sorts integers of up to 16 bits in linear time.
    recipients = recipients.astype(np.min_scalar_type(recipients.max(initial=0)))
    sort_indices = np.lexsort((ngrams[0], recipients))
    payloads = {
        recipient: parcels.pack(
            *(column[sort_indices[segment]] for column in (*ngrams, *extra_columns))
        )
        for recipient, segment in parcels.iter_recipient_slices(
            recipients[sort_indices]
        )
    }
    return parcels.build_messages(sender, payloads).to_batches()


def add_up(answers: pa.Table) -> pa.Table:
    """Sum the surprisal (``steps``) for each ``row`` across all shard responses."""
    partial_sums = [
        parcels.unpack(payload.as_py(), 2) for payload in answers["content"]
    ]
    return pa.table(list(_sum_by_row(*np.hstack(partial_sums))), ["row", "steps"])


def _sum_by_row(
    row_ids: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    row_ids, inverse = np.unique_inverse(row_ids)
    sums = np.zeros(len(row_ids), np.int64)
    np.add.at(sums, inverse, values)
    return row_ids, sums


def _aggregate_ngram_counts(
    ngrams: np.ndarray, counts: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams and their summed counts. ``counts`` defaults to 1 each."""
    if counts is None and len(ngrams) == 1:
        distinct, counts = np.unique_counts(ngrams[0])
        return distinct[None], counts
    sort_indices = (
        np.lexsort(ngrams[::-1]) if len(ngrams) > 1 else np.argsort(ngrams[0])
    )
    ngrams = ngrams.take(sort_indices, axis=1)
    starts = np.flatnonzero(run_starts(*ngrams))
    if counts is None:
        return ngrams.take(starts, axis=1), np.diff(starts, append=len(sort_indices))
    return ngrams.take(starts, axis=1), np.add.reduceat(counts[sort_indices], starts)


def _concat_payloads(payloads: Iterable[pa.Scalar], num_columns: int) -> np.ndarray:
    arrays = (parcels.unpack(payload.as_py(), num_columns) for payload in payloads)
    return np.hstack([np.empty((num_columns, 0), np.int64), *arrays])


def _unpack_shard(
    payloads: Iterable[pa.Scalar], packing: NgramPacking
) -> tuple[np.ndarray, ...]:
    """Deserialize a shard's payloads into ``(ngrams, orders, counts)``."""
    columns = _concat_payloads(payloads, packing.width + 2)
    return columns[:-2], columns[-2], columns[-1]
