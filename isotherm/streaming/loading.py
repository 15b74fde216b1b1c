"""Streaming jobs that route incoming rows to append-only tables."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from isotherm.metrics import TOPIC_CODES
from isotherm.operators import csv_lines
from isotherm.operators.reshape import filter_by_topic
from isotherm.operators.rows import prepend_literal_columns, union_dataframes
from isotherm.schemas import CITY_SCHEMA
from isotherm.session import run_concurrently
from isotherm.sources.scratch import cached
from isotherm.sources.warehouse import Warehouse
from isotherm.streaming.runner import AVAILABLE_NOW, Pace, read_stream, run_stream

LOADED_ROWS = "staging.city_stream"
REJECTED_LINES = "rejected.city_stream"
LOAD_LEDGER = "audit.city_stream_ledger"
TOPIC_TABLES = {topic: f"revisions.{topic}" for topic in TOPIC_CODES}


def _append_all(
    warehouse: Warehouse, outputs: Mapping[str, DataFrame], batch_id: int
) -> None:
    append_tasks = [
        partial(warehouse.append, name, df, batch_id) for name, df in outputs.items()
    ]
    run_concurrently(warehouse.spark, append_tasks)


def _count_lines_per_file(validated_df: DataFrame) -> DataFrame:
    return validated_df.groupBy("file_name").agg(
        count_if(csv_lines.is_loadable()).alias("loaded_count"),
        count("reason").alias("rejected_count"),
        F.max(when(csv_lines.is_loadable(), col("dt"))).alias("last_dt"),
    )


def stream_load_city_csv(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest city CSV lines as they arrive and return an audit summary for each file.

    Each batch appends its valid rows, rejected lines and per-file counts. The counts are additive,
    so the stream is stateless and the summary never rescans the loaded rows.
    """
    warehouse = warehouse or Warehouse.temporary(spark)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as validated_df:
            outputs = {
                LOADED_ROWS: csv_lines.select_valid_rows(validated_df),
                REJECTED_LINES: csv_lines.select_rejected_lines(validated_df),
                LOAD_LEDGER: _count_lines_per_file(validated_df),
            }
            _append_all(warehouse, outputs, batch_id)

    stream_df = csv_lines.validate_lines(
        read_stream(spark, data_dir, "city_csv_lines", pace), CITY_SCHEMA
    )
    run_stream(
        stream_df,
        write_batch,
        warehouse,
        [LOADED_ROWS, REJECTED_LINES, LOAD_LEDGER],
        pace,
    )
    return (
        warehouse.table_or_empty(LOAD_LEDGER, _count_lines_per_file(stream_df).schema)
        .groupBy("file_name")
        .agg(
            F.sum("loaded_count").alias("loaded_count"),
            F.sum("rejected_count").alias("rejected_count"),
            F.max("last_dt").alias("last_dt"),
        )
    )


def stream_indicator_topics(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append each incoming indicator revision to the table of every topic that lists its code."""
    warehouse = warehouse or Warehouse.temporary(spark)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as revisions_df:
            outputs = {
                table: filter_by_topic(revisions_df, topic)
                for topic, table in TOPIC_TABLES.items()
            }
            _append_all(warehouse, outputs, batch_id)

    stream_df = read_stream(spark, data_dir, "indicator_revisions", pace)
    run_stream(stream_df, write_batch, warehouse, list(TOPIC_TABLES.values()), pace)
    return union_dataframes(
        prepend_literal_columns(
            warehouse.table_or_empty(table, stream_df.schema), topic=topic
        )
        for topic, table in TOPIC_TABLES.items()
    )
