"""Default models and mixing targets for reports and pipelines, based on a corpus's labels."""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, crc32, when

from isotherm.llm import mixing, toxicity
from isotherm.llm.corpus import read_documents, read_labels
from isotherm.llm.domains import DomainClassifier, fit_domain_classifier
from isotherm.llm.string_kernel import KernelMachine

LOW_QUALITY = "low quality"


def is_held_out() -> Column:
    """Flag the 20% of document ids whose labels are held out for classifier evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def train_toxicity_classifier(spark: SparkSession, data_dir: str) -> KernelMachine:
    """Train a toxicity classifier on the corpus labels, excluding the holdout set."""
    labels = read_labels(spark, data_dir).filter(~is_held_out())
    return toxicity.fit_on_documents(read_documents(spark, data_dir), labels)


def train_domain_classifier(spark: SparkSession, data_dir: str) -> DomainClassifier:
    """Train a classifier with one high-quality domain per language and one low-quality domain."""
    documents = read_documents(spark, data_dir)
    labels = read_labels(spark, data_dir).join(
        documents.select("doc_id", "lang"), "doc_id"
    )
    domain = when(col("quality") == 1, col("lang")).when(
        col("quality") == 0, LOW_QUALITY
    )
    return fit_domain_classifier(documents, labels.withColumn("domain", domain))


def balanced_targets(share: float | None = None) -> mixing.Targets:
    """Return targets that upweight low-resource languages and downweight low-quality text.

    ``share`` is the token budget as a fraction of the corpus. If omitted, the targets keep as many
    tokens as the mixture allows without repeating documents.
    """
    return mixing.temperature_scaled_targets(
        exponent=0.7, factors={LOW_QUALITY: 0.25}, share=share
    )
