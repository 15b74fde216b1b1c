"""Immutable Parquet folders ("parts"), the unit of commit for every stored table.

Each write goes to a new folder and is committed only once Spark writes its ``_SUCCESS`` marker.
An interrupted job therefore leaves no partial output visible to readers, and no write modifies
files that a running query may be reading.
"""

import logging
import time
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from isotherm.sources import files

# Part kinds: a full table version, an appended batch, changes to a keyed table, and a compaction
# of several change parts (FOLD). A compacted part takes the number of the last change it includes.
VERSION = "version"
BATCH = "batch"
CHANGES = "changes"
FOLD = "fold"

PARTS_PER_FOLD = 8

_log = logging.getLogger(__name__)


class Part(NamedTuple):
    """A committed folder and its sequence number in the table's write history."""

    number: int
    path: str


def write_part(
    df: DataFrame, folder: str, kind: str, number: int, partition_by: Sequence[str] = ()
) -> Part:
    """Write a DataFrame as a new part. A random suffix avoids collisions with failed attempts."""
    path = f"{folder}/{kind}-{number:09d}-{uuid.uuid4().hex[:12]}"
    start_time = time.monotonic()
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    writer.partitionBy(*partition_by).parquet(path)
    _log.info("wrote %s in %.1f s", path, time.monotonic() - start_time)
    return Part(number, path)


def write_part_if_absent(
    df: DataFrame, folder: str, kind: str, number: int, partition_by: Sequence[str] = ()
) -> Part:
    """Write a numbered part unless an earlier attempt has already committed it.

    A replayed batch is still fully consumed, because a stream only commits its state once it is.
    """
    if existing_parts := list_committed_parts(df.sparkSession, folder, kind, number):
        _log.info("%s is already written", existing_parts[0].path)
        df.write.format("noop").mode("append").save()
        return existing_parts[0]
    return write_part(df, folder, kind, number, partition_by)


def list_committed_parts(
    spark: SparkSession, folder: str, kind: str, number: int | None = None
) -> list[Part]:
    """List committed parts of one kind, oldest first and deduplicated by number.

    If ``number`` is given, list only that part.
    """
    number_pattern = "*" if number is None else f"{number:09d}"
    paths = {}
    for marker in files.glob(spark, f"{folder}/{kind}-{number_pattern}-*/_SUCCESS"):
        path = marker.removesuffix("/_SUCCESS")
        paths.setdefault(int(path.split("-")[-2]), path)
    return [Part(*entry) for entry in sorted(paths.items())]


def compaction_span(number: int) -> int:
    """Return how many merges a compacted part covers: 8 for parts 8 and 16, 64 for part 64, etc."""
    span = 1
    while number and number % (span * PARTS_PER_FOLD) == 0:
        span *= PARTS_PER_FOLD
    return span


def list_active_change_parts(spark: SparkSession, folder: str) -> list[Part]:
    """List the fewest committed parts that cover all of a keyed table's merges, oldest first."""
    candidates = {
        part.number: (part, 1) for part in list_committed_parts(spark, folder, CHANGES)
    }
    candidates |= {
        p.number: (p, compaction_span(p.number))
        for p in list_committed_parts(spark, folder, FOLD)
    }
    parts = []
    max_uncovered = max(candidates, default=0)
    for part, span in sorted(candidates.values(), reverse=True):
        if part.number <= max_uncovered:
            parts.append(part)
            max_uncovered = part.number - span
    return parts[::-1]


def list_superseded_parts(spark: SparkSession, folder: str) -> list[Part]:
    """List a table's committed parts that new readers no longer use."""
    change_parts = {
        part
        for kind in (CHANGES, FOLD)
        for part in list_committed_parts(spark, folder, kind)
    }
    superseded_changes = sorted(
        change_parts - set(list_active_change_parts(spark, folder))
    )
    return list_committed_parts(spark, folder, VERSION)[:-1] + superseded_changes
