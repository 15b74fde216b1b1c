"""Fuzzy name matching by edit distance, using blocking to avoid comparing all pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    explode,
    expr,
    length,
    levenshtein,
    lit,
    sequence,
    struct,
    xxhash64,
)

from isotherm.functions.text import plain_name
from isotherm.operators.joins import lookup_join
from isotherm.operators.rows import repartition_for_parallelism
from isotherm.sources.scratch import materialize


def fuzzy_match_names(
    names: DataFrame,
    known_names: DataFrame,
    max_edits: int = 2,
    *,
    bucket_limit: int = 32,
) -> DataFrame:
    """Find the closest known name for each distinct ``name`` that is not in ``known_names``.

    Both DataFrames must have a ``name`` column. Names are normalized before comparison. The result
    has ``name``, ``match`` and ``edit_distance``; the last two are null if no match is within
    ``max_edits``. Ties go to the lexicographically smallest spelling.
    """
    all_names = names.withColumn("known", lit(False)).union(
        known_names.withColumn("known", lit(True))
    )
    spellings = materialize(
        all_names.filter(col("name").isNotNull())
        .groupBy("name")
        .agg(bool_or("known").alias("known"))
        .withColumn("plain", plain_name("name"))
    )
    unknown_names = spellings.filter("NOT known").select(
        "name", col("plain").alias("probe")
    )
    targets = (
        spellings.filter("known")
        .groupBy(col("plain").alias("target"))
        .agg(F.min("name").alias("match"))
    )
    candidates = _candidates(
        unknown_names.select("probe").distinct(), targets, max_edits, bucket_limit
    )
    best_matches = (
        candidates.withColumn(
            "edit_distance", levenshtein("probe", "target", max_edits)
        )
        .filter(col("edit_distance") >= 0)
        .groupBy("probe")
        .agg(F.min(struct("edit_distance", "match")).alias("best"))
    )
    matched = lookup_join(unknown_names, best_matches, ["probe"], "left")
    return matched.select("name", "best.match", "best.edit_distance")


def _candidates(
    probes: DataFrame, targets: DataFrame, max_edits: int, bucket_limit: int
) -> DataFrame:
    """Return a superset of the probe-target pairs within ``max_edits`` of each other.

    If a target is split into ``max_edits + 1`` segments, at least one appears unchanged in any
    matching probe (Li et al., "Pass-Join", 2011). When more than ``bucket_limit`` targets share a
    segment, such as a common suffix, joining on it would be quadratic. Those names are instead
    joined on variants with up to ``max_edits`` characters deleted, which only similar names share.
    """
    indexes = range(max_edits + 1)
    target_segments = _explode_segment_hashes(
        targets, "target", [(0, index, 0) for index in indexes], max_edits
    )
    # In a probe, a segment shifts by at most one position per preceding edit.
    alignments = [
        (length_diff, index, shift)
        for length_diff in range(-max_edits, max_edits + 1)
        for index in indexes
        for shift in range(-index, index + 1)
        if abs(length_diff - shift) <= max_edits - index
    ]
    probe_segments = _explode_segment_hashes(probes, "probe", alignments, max_edits)
    large_buckets = (
        target_segments.groupBy("bucket").count().filter(col("count") > bucket_limit)
    )

    selective_segments = lookup_join(
        target_segments, large_buckets, ["bucket"], "left_anti"
    )
    # Spark underestimates the size of exploded rows, so force sort-merge joins to avoid broadcasts.
    segment_pairs = probe_segments.join(
        selective_segments.hint("merge"), "bucket"
    ).drop("bucket")

    def get_deletion_hashes(segments: DataFrame, column: str) -> DataFrame:
        large_bucket_names = (
            lookup_join(segments, large_buckets, ["bucket"], "left_semi")
            .drop("bucket")
            .distinct()
        )
        return _explode_deletion_hashes(large_bucket_names, column, max_edits).hint(
            "merge"
        )

    deletion_pairs = get_deletion_hashes(probe_segments, "probe").join(
        get_deletion_hashes(target_segments, "target"), "remainder"
    )
    return segment_pairs.unionByName(deletion_pairs.drop("remainder"))


def _explode_segment_hashes(
    df: DataFrame, text_col: str, alignments: list[tuple[int, int, int]], max_edits: int
) -> DataFrame:
    """Explode each row into one per alignment, with the hash of that segment of ``text_col``.

    An alignment holds the text's length minus the target's, the index of the target segment, and
    the segment's shift.
    """
    exploded = df.selectExpr(
        "*",
        f"inline(array({', '.join(map(str, alignments))})) AS (longer, index, shift)",
    )
    target_length = f"(length({text_col}) - longer)"
    start, end = (
        f"int({target_length} * {index} div {max_edits + 1})"
        for index in ("index", "(index + 1)")
    )
    segment = f"substr({text_col}, {start} + shift + 1, {end} - {start})"
    return exploded.selectExpr(
        *df.columns, f"xxhash64({target_length}, index, {segment}) AS bucket"
    )


def _explode_deletion_hashes(df: DataFrame, text_col: str, max_edits: int) -> DataFrame:
    """Explode each row into the hashes of all text variants with up to ``max_edits`` deletions."""
    repartitioned = repartition_for_parallelism(df, xxhash64(text_col))
    variants = repartitioned.withColumns({"rest": col(text_col), "cut": lit(1)})
    for _ in range(max_edits):
        # Deletions are applied left to right; the position past the end is a no-op.
        positions = sequence(col("cut"), length("rest") + 1)
        variants = variants.withColumn("cut", explode(positions)).withColumn(
            "rest", expr("concat(left(rest, cut - 1), substr(rest, cut + 1))")
        )
    return variants.select(*df.columns, xxhash64("rest").alias("remainder")).distinct()
