"""Reports that run each operator on a corpus directory, replacing large outputs with digests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lit, lower, lpad, sha2

from isotherm.llm import bpe, mixing, recipes, toxicity
from isotherm.llm.corpus import repartition_if_small, read_documents
from isotherm.llm.exact_dedup import find_exact_duplicates
from isotherm.llm.pseudo_likelihood import fit_masked_model, score_pseudo_likelihood
from isotherm.llm.quality import score_quality
from isotherm.llm.sharding import shuffle_into_shards
from isotherm.llm.simhash import near_duplicate_groups
from isotherm.llm.substring_dedup import remove_repeated_passages
from isotherm.llm.tasks import utf8
from isotherm.llm.token_counts import length_histogram

SHARDS = 8
QUANTILES = (0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99, 0.999, 1.0)


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_documents(spark, data_dir))


def domain_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how often to sample each document to balance domains at the same corpus size."""
    documents = _load_documents(spark, data_dir)
    classifier = recipes.train_domain_classifier(spark, data_dir)
    mixture = mixing.fit_mixture(
        documents, classifier, recipes.balanced_targets(share=1.0)
    )
    return mixing.sampling_plan(documents, mixture)


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, perplexity and quality filter result."""
    return score_quality(_load_documents(spark, data_dir))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether it is the retained copy."""
    digest = lower(F.hex("digest")).alias("text_sha256")
    dedup_results = find_exact_duplicates(read_documents(spark, data_dir))
    return dedup_results.select("doc_id", "keep_id", "group_size", "kept", digest)


def uniform_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in eight shards, with its post-shuffle size and checksum.

    The size includes a separator. Shards are balanced by row count. Changing the number of shards
    requires a full reshuffle, so ``grown_shard`` is always null.
    """
    return shuffle_into_shards(read_documents(spark, data_dir), SHARDS).select(
        "doc_id",
        (length(utf8()).cast("bigint") + 1).alias("size"),
        crc32(utf8()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def masked_lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudo-likelihood under a masked LM trained on the whole corpus."""
    documents = _load_documents(spark, data_dir)
    return score_pseudo_likelihood(documents, fit_masked_model(documents))


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per context limit, the count of documents of that length and what truncation keeps."""
    histogram = length_histogram(
        _load_documents(spark, data_dir), bpe.load_tokenizer(spark)
    )
    totals = {
        "total_docs": histogram.total_docs,
        "total_tokens": histogram.total_tokens,
    }
    totals = {name: lit(total).cast("bigint") for name, total in totals.items()}
    return histogram.every_limit(QUANTILES).withColumns(totals)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    tokenizer = bpe.load_tokenizer(spark)
    encoded = bpe.encode(_load_documents(spark, data_dir), tokenizer, packed=True)
    return bpe.decode(encoded.select("doc_id", "token_ids"), tokenizer).selectExpr(
        "doc_id",
        f"length(token_ids) DIV {bpe.ID_TYPE.itemsize} AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as duplicates of earlier documents, and hash the rest."""
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity and whether its label, if any, was held out from training."""
    score = toxicity.toxicity(recipes.train_toxicity_classifier(spark, data_dir))
    scores = _load_documents(spark, data_dir).select(
        "doc_id", recipes.is_held_out().alias("held_out"), score.alias("score")
    )
    return scores.withColumn(
        "predicted", (col("score") >= toxicity.THRESHOLD).cast("int")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(_load_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))
