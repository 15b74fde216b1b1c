"""Convert raw documents to token ids: filter toxicity, deduplicate, rebalance domains, tokenize.

Each stage takes a SparkSession, the full output of the previous stage, and the corpus directory,
whose labelled documents are used to train the classifiers. Every stage but the last returns a
subset of its input rows with all columns preserved, regardless of their names. Any column may be
null, null text is treated as empty, text is never truncated, and empty input gives empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from isotherm.llm import bpe, mixing, recipes
from isotherm.llm.corpus import repartition_if_small, read_documents
from isotherm.llm.exact_dedup import drop_exact_duplicates
from isotherm.llm.simhash import drop_near_duplicates
from isotherm.llm.toxicity import drop_toxic
from isotherm.session import build_session
from isotherm.sources.scratch import MaterializationScope, materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing insults. Empty texts are kept; duplicates get the same result."""
    return drop_toxic(
        repartition_if_small(docs), recipes.train_toxicity_classifier(spark, sf_dir)
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the smallest id (nulls last)."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each near-duplicate cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample dominant languages and low-quality text. Duplicate rows are sampled together."""
    docs = repartition_if_small(docs)
    classifier = recipes.train_domain_classifier(spark, sf_dir)
    targets = recipes.balanced_targets()
    return mixing.resample(
        docs, mixing.fit_mixture(docs, classifier, targets, max_rate=1.0)
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and ``n_tokens`` per row. Empty text has no tokens."""
    encoded = bpe.encode(repartition_if_small(docs), bpe.load_tokenizer(spark))
    return encoded.selectExpr(
        "doc_id", "token_ids", "CAST(size(token_ids) AS BIGINT) AS n_tokens"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("mixing", mix_domains),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is materialized as Parquet in the shared directory and read back, after
    which the previous stage's output is released.
    """
    first_stage, *middle_stages, last_stage = (stage for _, stage in STAGES)
    with MaterializationScope(spark) as scope:
        docs = scope.store(first_stage(spark, read_documents(spark, sf_dir), sf_dir))
        for stage in middle_stages:
            docs = scope.replace(docs, stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline on the directory given on the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
