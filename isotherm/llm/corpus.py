"""Schemas, readers and helpers for the corpus documents and their optional labels."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, isnull, lit, struct

from isotherm.sources import files

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
LABELS = "doc_id bigint, quality int, toxic int"

# A Parquet file of up to this size may be a single row group, which only one task can read.
ROW_GROUP_BYTES = 128 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``<data_dir>/documents.parquet``, a file or a folder."""
    return spark.read.schema(DOCUMENTS).parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``<data_dir>/labels.parquet``, whose flags are 0, 1 or null."""
    return spark.read.schema(LABELS).parquet(f"{data_dir}/labels.parquet")


def repartition_if_small(documents: DataFrame) -> DataFrame:
    """Repartition input read from a single small file, so that expensive work runs in parallel."""
    spark = documents.sparkSession
    paths = documents.inputFiles()
    if (
        len(paths) != 1
        or files.size_in_bytes(spark, files.from_uri(paths[0])) > ROW_GROUP_BYTES
    ):
        return documents
    return documents.repartition(spark.sparkContext.defaultParallelism, "doc_id")


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace nulls in a text column with the empty string."""
    return coalesce(text, lit(""))


def id_sort_key(*tie_breakers: Column | str) -> Column:
    """Return a sort key that orders rows by ``doc_id`` (nulls last), then by the tie-breakers."""
    return struct(isnull("doc_id").alias("lacks_id"), "doc_id", *tie_breakers)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
