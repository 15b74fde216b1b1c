"""Substring deduplication: remove passages that also occur in an earlier document.

Documents are shuffled once into buckets of bounded size, and each bucket is processed in three passes:

1. Build a sketch of the bucket's word windows. All sketches are merged into one count-min sketch.
2. Look up each window in the merged sketch. It never underestimates, so a window with a count of one
   is unique. The rest are grouped by a 128-bit digest of their words, first within the bucket and
   then across buckets, to find the earliest document containing each.
3. Remove the windows that occur in an earlier document.

Windows are deduplicated within each bucket before the shuffle. This limits skew: the load that a
very common passage puts on any one task is bounded by the number of buckets.
"""

from collections.abc import Callable
from dataclasses import dataclass
from hashlib import sha256
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, pmod, xxhash64

from isotherm.llm import parcels
from isotherm.llm.arrays import (
    binary_array,
    iter_blocks,
    sizes_to_offsets,
    offsets_to_segment_ids,
    run_starts,
)
from isotherm.llm.count_min import CountMinSketch
from isotherm.llm.locators import ensure_parquet_backed, locator
from isotherm.llm.parcels import MESSAGE_SCHEMA, build_messages, payloads_by_sender
from isotherm.llm.tasks import utf8
from isotherm.llm.words import Words
from isotherm.session import get_shuffle_partitions
from isotherm.shipping import ship_library

WINDOW_WORDS = 50
BUCKET_BYTES = 6 << 20

# With words of about six bytes, this gives a false positive rate of about 1% on unique windows.
COUNTERS_PER_BYTE = 1.5

_RESULT_SCHEMA = (
    "doc_id bigint, text string, n_words bigint, n_removed bigint,"
    " removed_spans array<struct<start: bigint, stop: bigint>>"
)


def remove_repeated_passages(
    documents: DataFrame,
    window_words: int = WINDOW_WORDS,
    bundle_bytes: int = BUCKET_BYTES,
    counters_per_byte: float = COUNTERS_PER_BYTE,
) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a smaller id.

    Windows are matched against the original input, not the deduplicated text. Each output row has
    ``doc_id``, ``text`` (the remaining words joined by spaces), ``n_words``, ``n_removed`` and
    ``removed_spans`` (half-open ranges of word indices). Other input columns are ignored.

    Nothing is removed from a text that is null or shorter than a window. Duplicates within one
    document, or between rows with the same id, are kept. Null ids are unordered, so their rows
    have no words removed and cause no removals from other rows.

    The last two parameters only affect performance. A task needs about 40 times ``bundle_bytes``
    of memory, and larger buckets reduce the shuffle size.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    spark = documents.sparkSession
    documents = ensure_parquet_backed(documents)
    total_bytes = documents.agg(F.sum(length(utf8()) + 1)).first()[0] or 1
    num_partitions = max(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    num_buckets = max(
        ceil(total_bytes / bundle_bytes),
        min(num_partitions, ceil(32 * total_bytes / bundle_bytes)),
    )
    passes = _DedupPasses(
        window_words,
        CountMinSketch(
            num_buckets, ceil(counters_per_byte * total_bytes / num_buckets)
        ),
    )

    def group_by_recipient(df: DataFrame) -> GroupedData:
        return df.repartition(num_partitions, "recipient").groupBy("recipient")

    def run_step(step: Callable[..., pa.Table], grouped: GroupedData) -> GroupedData:
        return group_by_recipient(
            grouped.applyInArrow(lambda key, table: step(key, table), MESSAGE_SCHEMA)
        )

    ship_library(spark)
    buckets = group_by_recipient(assign_buckets(documents, num_buckets))
    estimates = run_step(passes.merge, run_step(passes.sketch, buckets))
    candidates = buckets.cogroup(estimates).applyInArrow(
        lambda key, bucket, messages: passes.claim(key, bucket, messages),
        MESSAGE_SCHEMA,
    )
    duplicates = run_step(passes.judge, group_by_recipient(candidates))
    return buckets.cogroup(duplicates).applyInArrow(
        lambda bucket, messages: passes.cut(bucket, messages), _RESULT_SCHEMA
    )


def assign_buckets(documents: DataFrame, num_buckets: int) -> DataFrame:
    """Return each row's ``doc_id``, its ``text`` as bytes, and its bucket id as ``recipient``.

    Buckets are assigned by hashing the row's file position, so even identical rows are spread out.
    """
    bucket_id = (
        pmod(xxhash64(locator(documents)), lit(num_buckets))
        .cast("int")
        .alias("recipient")
    )
    return documents.select(
        col("doc_id").cast("bigint"), utf8().alias("text"), bucket_id
    )


@dataclass(frozen=True)
class _DedupPasses:
    """Executor-side steps. Within a bucket, a window is identified by the index of its first word."""

    width: int
    counts: CountMinSketch

    def sketch(self, key: tuple[pa.Scalar, ...], bucket: pa.Table) -> pa.Table:
        """Send each slice of the bucket's sketch to the task that merges it."""
        hashes = [
            Words(block).windows(self.width)[1]
            for block in iter_blocks(_sort_bucket(bucket)[1])
        ]
        return build_messages(
            key[0].as_py(), self.counts.sketch(np.concatenate(hashes))
        )

    def merge(self, key: tuple[pa.Scalar, ...], sketches: pa.Table) -> pa.Table:
        """Merge one slice across all sketches and send the estimates back to each sender."""
        return build_messages(
            key[0].as_py(), self.counts.merge(payloads_by_sender(sketches))
        )

    def claim(
        self, key: tuple[pa.Scalar, ...], bucket: pa.Table, estimates: pa.Table
    ) -> pa.Table:
        """Emit each candidate window for the earliest document in the bucket that contains it.

        Occurrences in later documents are known duplicates and are routed to a negative recipient id.
        """
        bucket_id = key[0].as_py()
        windows = self._candidates(bucket, payloads_by_sender(estimates))
        is_duplicate = _has_earlier_duplicate(*windows[:3])
        candidates = windows[:, ~is_duplicate]
        reducers = candidates[0] % self.counts.slices
        order = np.argsort(reducers, kind="stable")
        candidates, reducers = candidates[:, order], reducers[order]
        payloads = {
            reducer: parcels.pack(*candidates[:, part])
            for reducer, part in parcels.iter_recipient_slices(reducers)
        }
        return build_messages(
            bucket_id,
            {**payloads, -1 - bucket_id: parcels.pack(windows[3, is_duplicate])},
        )

    def judge(self, key: tuple[pa.Scalar, ...], messages: pa.Table) -> pa.Table:
        """Report to each bucket which of its candidates also occur in an earlier document."""
        reducer_id = key[0].as_py()
        payloads = payloads_by_sender(messages)
        if reducer_id < 0:
            return build_messages(reducer_id, payloads)
        candidates = [parcels.unpack(payload, 4) for payload in payloads.values()]
        is_duplicate = _has_earlier_duplicate(*np.concatenate(candidates, axis=1)[:3])
        is_duplicate = np.split(
            is_duplicate,
            np.cumsum([part.shape[1] for part in candidates[:-1]], dtype=np.int64),
        )
        results = zip(payloads, candidates, is_duplicate, strict=True)
        return build_messages(
            reducer_id,
            {
                sender: parcels.pack(part[3, mask])
                for sender, part, mask in results
                if mask.any()
            },
        )

    def cut(self, bucket: pa.Table, duplicates: pa.Table) -> pa.Table:
        """Return the bucket's documents with their duplicate windows removed."""
        ids, texts = _sort_bucket(bucket)
        starts = np.concatenate(
            [
                parcels.unpack(payload, 1)[0]
                for payload in payloads_by_sender(duplicates).values()
            ]
        )
        results = []
        for words in map(Words, iter_blocks(texts)):
            results.append(
                _remove_words(
                    words, words.covered_by(starts[starts < len(words)], self.width)
                )
            )
            starts = starts[starts >= len(words)] - len(words)
        return pa.concat_tables(results).add_column(0, "doc_id", ids)

    def _candidates(self, bucket: pa.Table, estimates: dict[int, bytes]) -> np.ndarray:
        """Return possible duplicate windows as four rows: both digest halves, doc id and word index."""
        ids, texts = _sort_bucket(bucket)
        word_blocks = [Words(block) for block in iter_blocks(texts)]
        window_starts, hashes = zip(
            *(words.windows(self.width) for words in word_blocks), strict=True
        )
        is_candidate = self.counts.maybe_repeated(np.concatenate(hashes), estimates)
        has_id = ids.is_valid().to_numpy(zero_copy_only=False)
        ids = ids.fill_null(0).to_numpy()
        candidates, doc_offset, word_offset = [], 0, 0
        for words, starts in zip(word_blocks, window_starts, strict=True):
            starts, is_candidate = (
                starts[is_candidate[: len(starts)]],
                is_candidate[len(starts) :],
            )
            doc_indices = doc_offset + offsets_to_segment_ids(words.bounds)[starts]
            rows = [
                _hash_windows(words, starts, self.width),
                ids[doc_indices],
                word_offset + starts,
            ]
            candidates.append(np.vstack(rows)[:, has_id[doc_indices]])
            doc_offset += len(words.counts())
            word_offset += len(words)
        return np.concatenate(candidates, axis=1)


def _sort_bucket(bucket: pa.Table) -> tuple[pa.Array, pa.Array]:
    """Return a bucket's ids and texts, sorted so that every pass sees the same order."""
    bucket = bucket.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return bucket["doc_id"].combine_chunks(), bucket["text"].combine_chunks()


def _hash_windows(words: Words, window_starts: np.ndarray, width: int) -> np.ndarray:
    """Return the first 128 bits of each window's SHA-256 digest as two int64 rows."""
    joined, offsets = words.spaced(words.covered_by(window_starts, width))
    content = joined.tobytes()
    starts = offsets[window_starts]
    stops = offsets[window_starts + width]
    byte_ranges = map(slice, starts.tolist(), stops.tolist())
    digests = b"".join(
        [sha256(content[byte_range]).digest() for byte_range in byte_ranges]
    )
    return np.frombuffer(digests, np.int64).reshape(-1, 4)[:, :2].T


def _has_earlier_duplicate(
    high: np.ndarray, low: np.ndarray, ids: np.ndarray
) -> np.ndarray:
    """Return a mask of the windows whose digest (``high``, ``low``) also occurs with a smaller id."""
    order = np.argsort(high)
    if (run_starts(high[order]) != run_starts(high[order], low[order])).any():
        order = np.lexsort((low, high))
    is_first = run_starts(high[order], low[order])
    min_ids = np.minimum.reduceat(ids[order], np.flatnonzero(is_first))
    is_duplicate = np.empty(len(ids), bool)
    is_duplicate[order] = ids[order] > min_ids[np.cumsum(is_first) - 1]
    return is_duplicate


def _remove_words(words: Words, is_removed: np.ndarray) -> pa.Table:
    joined, offsets = words.spaced(~is_removed)
    text = pc.ascii_rtrim(
        binary_array(joined, offsets[words.bounds]).view(pa.string()), " "
    )
    doc_indices = offsets_to_segment_ids(words.bounds)
    runs = np.flatnonzero(run_starts(is_removed, doc_indices))
    starts = runs[is_removed[runs]]
    stops = np.append(runs, len(words))[1:][is_removed[runs]]
    doc_starts = words.bounds[doc_indices[starts]]
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, stops - doc_starts], ["start", "stop"]
    )
    return pa.table(
        {
            "text": text,
            "n_words": words.counts(),
            "n_removed": np.diff(sizes_to_offsets(is_removed)[words.bounds]),
            "removed_spans": pa.ListArray.from_arrays(
                np.searchsorted(starts, words.bounds), spans
            ),
        }
    )
