"""Raw tables: one unprocessed Parquet file or folder per source."""

from pyspark.sql import DataFrame, SparkSession

from isotherm.schemas import RAW_SCHEMAS


def read_raw(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Read ``<data_dir>/<source>.parquet`` (a file or folder) with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[source]).parquet(
        f"{data_dir}/{source}.parquet"
    )
