"""Bounded, stratified sampling of labelled documents for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from isotherm.llm.joins import broadcast_if_small
from isotherm.sources.scratch import materialize


def sample_per_label(labels: DataFrame, label_col: str, size: int) -> DataFrame:
    """Sample about ``size`` rows per non-null label by id hash, keeping all rows of rarer labels.

    Duplicate rows count once. The row count never exceeds ``size`` times the number of labels.
    """
    labelled = labels.select("doc_id", label_col).dropna().distinct()
    counts = materialize(labelled.groupBy(label_col).count())
    approx_rank = (xxhash64("doc_id") / 2.0**64 + 0.5) * col("count")
    sampled = labelled.join(broadcast_if_small(counts), label_col).filter(
        approx_rank <= size
    )
    return (
        sampled.orderBy(approx_rank)
        .limit(size * counts.count())
        .select("doc_id", label_col)
    )


def join_texts(sample: DataFrame, documents: DataFrame) -> DataFrame:
    """Join ``text`` to the sample on ``doc_id``, repartition across all cores, and materialize.

    If documents share an id, the text that sorts last is used, so the sample cannot grow.
    """
    texts = documents.select("doc_id", "text").join(
        broadcast_if_small(materialize(sample)), "doc_id"
    )
    texts = texts.groupBy(*sample.columns).agg(F.max("text").alias("text"))
    num_partitions = sample.sparkSession.sparkContext.defaultParallelism
    return materialize(texts.repartition(num_partitions, "doc_id"))
