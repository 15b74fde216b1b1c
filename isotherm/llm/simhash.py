"""Near-duplicate detection by SimHash (Charikar, 2002): similar texts get similar fingerprints."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from isotherm.llm.corpus import repartition_if_small, id_sort_key
from isotherm.llm.hamming_balls import BITS, find_hamming_edges
from isotherm.llm.joins import salted_left_join
from isotherm.llm.locators import ensure_parquet_backed, locator, drop_rows_by_locator
from isotherm.llm.tasks import map_blocks, utf8
from isotherm.operators.components import connected_components
from isotherm.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

# Hashes per batch, capped so that the 16-bit counters cannot overflow.
_HASH_BATCH_SIZE = (1 << 16) - 1


def fingerprint(
    text: Column | str = "text", shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return a text's 64-bit SimHash as a bigint.

    ASCII letters are lowercased, and each shingle of ``shingle_words`` space-joined words is hashed
    with XXH64. A shorter text forms a single shingle. A bit is set if it is set in more than half
    of the hashes, so ties give 0. Null texts and texts without words have fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def fingerprint_block(texts: pa.Array) -> pa.Array:
        bits = [_majority_bits(text, shingle_words) for text in texts.to_pylist()]
        return pa.array(np.packbits(bits).view(np.int64))

    return map_blocks(fingerprint_block, utf8(text), "bigint")


def _majority_bits(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return 2 * bit_counts > len(hashes)


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``.

    Two rows are connected if their fingerprints are within Hamming distance ``max_distance``.
    ``component_id`` is the smallest id in the row's connected component, and is null only if all
    its ids are null. Texts without words share fingerprint 0 and are grouped like any others, as
    are duplicate rows. Other columns are ignored.
    """
    fingerprints = documents.select(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    members = _with_group_representative(fingerprints, id_sort_key(), max_distance)
    return members.select(
        "doc_id", "fingerprint", col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, preserving all columns.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by storage
    order.
    """
    documents = ensure_parquet_backed(documents)
    with_locators = repartition_if_small(
        documents.select("doc_id", "text", locator(documents).alias("locator"))
    )
    fingerprints = with_locators.withColumn(
        "fingerprint", fingerprint("text", shingle_words)
    ).drop("text")
    members = _with_group_representative(
        fingerprints, id_sort_key("locator"), max_distance
    )
    return drop_rows_by_locator(documents, members.filter("locator <> keeper.locator"))


def _with_group_representative(
    fingerprints: DataFrame, sort_key: Column, max_distance: int
) -> DataFrame:
    """Add ``keeper``, the minimum sort key in each row's group. Equal fingerprints share a node."""
    fingerprints = materialize(fingerprints.withColumn("rank", sort_key))
    nodes = fingerprints.groupBy("fingerprint").agg(
        F.min("rank").alias("rank"), count("*").alias("size")
    )
    components = connected_components(
        find_hamming_edges(fingerprints, max_distance)
    ).toDF("fingerprint", "component")
    nodes = nodes.join(components, "fingerprint", "left").filter(
        "size > 1 OR component IS NOT NULL"
    )
    nodes = materialize(
        nodes.withColumn("component", coalesce("component", "fingerprint"))
    )
    representatives = nodes.groupBy("component").agg(F.min("rank").alias("keeper"))
    nodes = salted_left_join(nodes, representatives, ["component"], "fingerprint")
    members = salted_left_join(
        fingerprints, nodes.select("fingerprint", "keeper"), ["fingerprint"], "rank"
    )
    return members.withColumn("keeper", coalesce("keeper", "rank"))
