"""Row locators, which identify a row by its Parquet file path and row index.

Unlike an id, a locator is always non-null and unique. Unlike a partition id, it is stable across
jobs and task retries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from isotherm.llm.corpus import unique_column_name
from isotherm.llm.joins import broadcast_if_small
from isotherm.sources import files
from isotherm.sources.scratch import materialize, create_scratch_folder


def ensure_parquet_path(df: DataFrame) -> str:
    """Return the source path of a plain Parquet scan, or else the path of a new scratch copy."""
    spark = df.sparkSession
    paths = sorted(df.inputFiles())
    is_scan = df._jdf.queryExecution().analyzed().nodeName() == "LogicalRelation"
    if is_scan and paths and all(path.endswith(".parquet") for path in paths):
        path = files.from_uri(
            paths[0] if len(paths) == 1 else paths[0].rpartition("/")[0]
        )
        source_df = spark.read.parquet(path)
        if source_df.schema == df.schema and sorted(source_df.inputFiles()) == paths:
            return path
    path = f"{create_scratch_folder(spark, 'located')}/rows"
    df.write.parquet(path)
    return path


def ensure_parquet_backed(df: DataFrame) -> DataFrame:
    """Return the same rows as a direct Parquet scan, so that locators are available."""
    return df.sparkSession.read.schema(df.schema).parquet(ensure_parquet_path(df))


def locator(parquet_df: DataFrame) -> Column:
    """Return a struct of the ``file`` path and ``row`` index for each row of a Parquet scan."""
    metadata = parquet_df.metadataColumn("_metadata")
    return struct(
        metadata["file_path"].alias("file"), metadata["row_index"].alias("row")
    )


def drop_rows_by_locator(parquet_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Drop the rows of a Parquet scan listed in the ``locator`` column of ``excluded_df``."""
    join_key = unique_column_name(parquet_df, "locator")
    excluded_df = broadcast_if_small(
        materialize(excluded_df.select(col("locator").alias(join_key)))
    )
    return (
        parquet_df.withColumn(join_key, locator(parquet_df))
        .join(excluded_df, join_key, "left_anti")
        .drop(join_key)
    )
