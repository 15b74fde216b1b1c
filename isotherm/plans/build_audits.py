"""Audits stored with each layer during a build. Only counts are shuffled, never full tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    when,
)

from isotherm.metrics import TOPIC_CODES
from isotherm.operators.audits import key_counts
from isotherm.operators.joins import join_on_month, lookup_join
from isotherm.operators.rows import prepend_literal_columns, union_dataframes
from isotherm.plans.audits import INDICATOR_KEYS
from isotherm.plans.layers import TEMPERATURE_TABLES
from isotherm.schemas import TEMPERATURE_KEYS
from isotherm.sources.scratch import MaterializationScope
from isotherm.sources.warehouse import Warehouse


def store_temperature_audit(
    warehouse: Warehouse, countries: DataFrame, layer: str
) -> None:
    """Store one row of audit counts for each temperature table in a layer.

    ``orphan_count`` counts rows whose month is not in the modeled global series, and
    ``countryless_count`` rows whose country is not in ``countries``. Inapplicable counts are null.
    """
    global_months = (
        warehouse.table("modeled.globe")
        .select("dt", _flag_column("has_month"))
        .distinct()
    )

    def audit_table(table: str) -> DataFrame:
        df = warehouse.table(f"{layer}.{table}")
        checks = {"orphan_count": isnull("has_month")}
        if "major_city" in df.columns:
            checks["major_count"] = isnotnull("major_city")
        joined_df = join_on_month(df, global_months, "left")
        counts = key_counts(joined_df, TEMPERATURE_KEYS[table], monthly=True, **checks)
        if layer != "staging" and table in ("city", "state"):
            unmatched_df = lookup_join(
                df.groupBy("country").count(), countries, ["country"], "left_anti"
            )
            counts = counts.crossJoin(
                unmatched_df.selectExpr("nvl(sum(count), 0) AS countryless_count")
            )
        optional_cols = {
            name: name if name in counts.columns else f"bigint(NULL) AS {name}"
            for name in ("countryless_count", "major_count")
        }
        counts = counts.selectExpr(
            *counts.drop(*optional_cols).columns, *optional_cols.values()
        )
        return prepend_literal_columns(counts, layer=layer, table_name=table)

    counts = union_dataframes(map(audit_table, TEMPERATURE_TABLES[layer]))
    warehouse.store(f"audit.{layer}_temperatures", counts, replace=True)


def store_indicator_audit(
    warehouse: Warehouse, countries: DataFrame | None, layer: str
) -> None:
    """Store audit counts for a layer's topic tables, and failure counts per check and country."""
    key = INDICATOR_KEYS[layer]
    topic_dfs = (
        prepend_literal_columns(warehouse.table(f"{layer}.{t}").select(*key), topic=t)
        for t in TOPIC_CODES
    )
    counts_by_key = union_dataframes(topic_dfs).groupBy("topic", *key).count()
    counts_by_country = counts_by_key.groupBy("topic", "country_name").agg(
        F.sum("count").alias("row_count"),
        count("*").alias("key_count"),
        expr("sum(count) FILTER (WHERE count > 1) AS repeated_rows"),
    )
    with MaterializationScope(warehouse.spark) as scope:
        counts = scope.store(counts_by_country)
        parent_dfs = {
            "population": counts.filter("topic = 'population'").select("country_name")
        }
        if countries is not None:
            parent_dfs["country"] = countries.toDF("country_name")
        failure_counts = {"key": col("repeated_rows")}
        for check, parent_df in parent_dfs.items():
            counts = lookup_join(
                counts,
                parent_df.select("*", _flag_column(check)),
                ["country_name"],
                "left",
            )
            failure_counts[check] = when(
                isnull(check) & (col("topic") != check), col("row_count")
            )

        failure_map = map_from_arrays(
            lit(list(failure_counts)), array(*failure_counts.values())
        )
        findings = counts.select(
            "*", explode(failure_map).alias("check_name", "failed_count")
        )
        findings = findings.select(
            "topic", "check_name", "country_name", "failed_count"
        )
        reports = {
            "indicators": _aggregate_topic_counts(
                counts.withColumn("unmatched", failure_counts["population"])
            ),
            "indicator_findings": findings.filter("failed_count > 0"),
        }
        warehouse.replace_all(
            {
                f"audit.{layer}_{name}": prepend_literal_columns(df, layer=layer)
                for name, df in reports.items()
            }
        )


def _aggregate_topic_counts(counts_by_country: DataFrame) -> DataFrame:
    def sum_or_zero(column: str) -> Column:
        return coalesce(F.sum(column), lit(0))

    # Start from the full topic list so that empty tables still get a row.
    topics = counts_by_country.sparkSession.tvf.explode(lit(list(TOPIC_CODES))).toDF(
        "topic"
    )
    return (
        topics.unionByName(counts_by_country, allowMissingColumns=True)
        .groupBy("topic")
        .agg(
            sum_or_zero("row_count").alias("row_count"),
            sum_or_zero("key_count").alias("key_count"),
            when(col("topic") != "population", sum_or_zero("unmatched")).alias(
                "unmatched_count"
            ),
        )
    )


def _flag_column(name: str) -> Column:
    return lit(True).alias(name)
