"""Streaming exact deduplication with state that never expires.

Two texts are duplicates if they match after collapsing each run of ASCII whitespace to one space.
The RocksDB state store maps each digest to the id and locator of its first document and holds no
text. On a hash match, both texts are fetched by locator and compared in full, so a hash collision
never drops a document. Rows are processed with built-in Spark functions only.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    isnull,
    lit,
    raise_error,
    regexp_replace,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from isotherm.llm.corpus import id_sort_key, text_or_empty
from isotherm.llm.joins import broadcast_if_small, salted_left_join
from isotherm.llm.locators import (
    ensure_parquet_backed,
    locator,
    ensure_parquet_path,
    drop_rows_by_locator,
)
from isotherm.session import ROCKSDB_STATE_STORE_SETTINGS, new_session_with_settings
from isotherm.sources import files
from isotherm.sources.scratch import MaterializationScope, create_scratch_folder
from isotherm.streaming.runner import Pace, stream_parquet

_LOCATOR = "struct<file: string, row: bigint>"
_INCOMING_SCHEMA = f"doc_id bigint, locator {_LOCATOR}, digest binary"
# ``own_text`` is null unless the text differs from the first text with the same digest.
_STATE_SCHEMA = f"{_INCOMING_SCHEMA}, first_id bigint, own_text string"

# Maximum number of paths to list in the filter that prunes unneeded files from a scan.
_MAX_NAMED_FILES = 1000


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of the text as 32 bytes."""
    return unhex(sha2(text, 256))


def normalized_text() -> Column:
    """Collapse each whitespace run to one space. Single spaces need no replacement."""
    return regexp_replace(text_or_empty(), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


@dataclass(frozen=True)
class Deduplicator:
    """Incrementally deduplicates Parquet documents at ``source``, with state in ``state_folder``.

    Files may be added to the source at any time, but must not change afterwards. An executor or
    application failure loses no data: the next ``catch_up`` replays the unfinished micro-batch.
    """

    spark: SparkSession
    source: str
    state_folder: str
    schema: StructType | str = "doc_id bigint, text string"
    digest: Callable[[Column], Column] = sha256

    def catch_up(self, max_files_per_batch: int | None = None) -> None:
        """Process the files added since the last call."""
        spark = new_session_with_settings(self.spark, ROCKSDB_STATE_STORE_SETTINGS)
        trigger = Pace(None, max_files_per_batch)
        incoming_folder = f"{self.state_folder}/arrivals"
        documents = stream_parquet(spark, self.source, self.schema, trigger)
        digests = documents.select(
            col("doc_id").cast("bigint"),
            locator(documents).alias("locator"),
            self.digest(normalized_text()).alias("digest"),
        )
        self._run(
            digests.writeStream.format("parquet").option("path", incoming_folder),
            "digests",
        )

        incoming = stream_parquet(spark, incoming_folder, _INCOMING_SCHEMA, trigger)
        # In a stream, current_timestamp() is the micro-batch time, so earlier batches sort first.
        sort_key = struct(
            current_timestamp().alias("at"), id_sort_key("locator").alias("document")
        )
        by_digest = incoming.withColumn("claim", sort_key).groupBy("digest")
        state = by_digest.agg(F.min("claim").document.alias("first"))
        combined = incoming.unionByName(state, allowMissingColumns=True)
        self._run(
            combined.writeStream.outputMode("update").foreachBatch(self._record), "hits"
        )

    def verdicts(self) -> DataFrame:
        """Return the deduplication result for each document processed so far.

        Each row has ``doc_id``, ``locator``, ``digest``, the ``group_size`` of its duplicate group,
        the ``keep_id`` of the group's retained document, and a ``kept`` flag. The document with the
        smallest id is retained, regardless of file arrival order.
        """
        success_markers = files.glob(
            self.spark, f"{self.state_folder}/ledger/*/_SUCCESS"
        )
        committed_paths = [
            marker.removesuffix("/_SUCCESS") for marker in success_markers
        ]
        ledger = self.spark.read.schema(_STATE_SCHEMA).parquet(*committed_paths)
        ledger = ledger.withColumn("text_class", struct("digest", "own_text"))
        groups = ledger.groupBy("text_class").agg(
            F.min(id_sort_key("locator")).alias("keeper"), count("*").alias("size")
        )
        members = salted_left_join(
            ledger, groups.filter("size > 1"), ["text_class"], "locator"
        )
        canonical = coalesce("keeper", id_sort_key("locator"))
        return members.select(
            "doc_id",
            "locator",
            "digest",
            canonical.doc_id.alias("keep_id"),
            coalesce("size", lit(1)).alias("group_size"),
            (canonical.locator == col("locator")).alias("kept"),
        )

    def _run(self, writer: DataStreamWriter, name: str) -> None:
        checkpoint_path = f"{self.state_folder}/progress/{name}"
        writer = writer.option("checkpointLocation", checkpoint_path).trigger(
            availableNow=True
        )
        writer.start().awaitTermination()

    def _record(self, batch: DataFrame, batch_id: int) -> None:
        """Verify a micro-batch's documents against their state entries and write the results."""
        with MaterializationScope(batch.sparkSession) as scope:
            batch = scope.store(batch)
            state_entries = batch.filter("first IS NOT NULL").selectExpr(
                "digest", "first.doc_id AS first_id", "first.locator AS first_locator"
            )
            incoming = batch.filter("first IS NULL").drop("first")
            incoming = scope.store(
                salted_left_join(incoming, state_entries, ["digest"], "locator")
            )
            matches = incoming.filter("locator <> first_locator")
            locators = matches.selectExpr(
                "explode(array(locator, first_locator)) AS locator"
            ).distinct()
            texts = scope.store(self._fetch(scope.store(locators)))
            ledger = _verify_hash_matches(matches, texts).unionByName(
                incoming.filter("locator = first_locator"), allowMissingColumns=True
            )
            self._write_once(ledger.drop("first_locator"), batch_id)

    def _write_once(self, ledger: DataFrame, batch_id: int) -> None:
        """Write a batch idempotently, using a new folder per attempt until one commits."""
        attempt_prefix = f"{self.state_folder}/ledger/batch-{batch_id}-attempt-"
        if not files.glob(self.spark, f"{attempt_prefix}*/_SUCCESS"):
            ledger.write.parquet(
                f"{attempt_prefix}{len(files.glob(self.spark, attempt_prefix + '*'))}"
            )

    def _fetch(self, locators: DataFrame) -> DataFrame:
        """Read the normalized ``text`` for each requested ``locator``."""
        source_df = locators.sparkSession.read.schema(self.schema).parquet(self.source)
        texts = source_df.select(locator(source_df).alias("locator"), "text")
        file_rows = (
            locators.select("locator.file").distinct().take(_MAX_NAMED_FILES + 1)
        )
        if len(file_rows) <= _MAX_NAMED_FILES:
            texts = texts.filter(
                col("locator.file").isin([row.file for row in file_rows])
            )
        texts = texts.join(broadcast_if_small(locators), "locator", "left_semi")
        return texts.select("locator", normalized_text().alias("text"))


def _verify_hash_matches(matches: DataFrame, texts: DataFrame) -> DataFrame:
    """Add ``own_text`` to each match: its text if it differs from the first document's, or null."""
    first_texts = texts.toDF("first_locator", "first_text")
    pairs = salted_left_join(matches, first_texts, ["first_locator"], "locator").join(
        texts, "locator", "left"
    )
    missing_text_error = raise_error(
        "a file that was deduplicated has since been changed or removed"
    )
    own_text = when(isnull("text") | isnull("first_text"), missing_text_error).when(
        col("text").cast("binary") != col("first_text").cast("binary"), col("text")
    )
    return pairs.withColumn("own_text", own_text).drop("text", "first_text")


def find_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Run a new ``Deduplicator`` over a whole table and return its per-document results.

    Null and empty texts are treated as equal. Exactly one row per group is kept: null ids sort
    last, and ties on id are broken by storage order. Other columns are ignored.
    """
    spark = documents.sparkSession
    state_folder = create_scratch_folder(spark, "dedup")
    deduplicator = Deduplicator(
        spark, ensure_parquet_path(documents), state_folder, documents.schema
    )
    deduplicator.catch_up()
    return deduplicator.verdicts()


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all columns unchanged."""
    documents = ensure_parquet_backed(documents)
    return drop_rows_by_locator(
        documents, find_exact_duplicates(documents).filter("NOT kept")
    )
