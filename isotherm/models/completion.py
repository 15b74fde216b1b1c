"""Imputation of missing values in the indicator panel using a factor model.

A few latent factors per country and year, such as wealth and size, explain most values. A country's
factors are inferred from the metrics it reports and then used to predict the missing ones.

Metric loadings and country factors are both DataFrames, so both dimensions scale out. Each EM
iteration aggregates small partial sums per metric, and no task holds all the values of a metric.
"""

import sys
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    log,
    map_from_entries,
    pandas_udf,
    pmod,
    posexplode,
    posexplode_outer,
    regr_slope,
    sequence,
    skewness,
    stddev_pop,
    struct,
    transform,
    try_element_at,
    when,
)

from isotherm.functions.numbers import clamp
from isotherm.models.factors import Basis, FactorModel, refit_loadings
from isotherm.operators.joins import lookup_join
from isotherm.operators.reshape import (
    interpolate_years,
    aggregate_by_series,
    year_values_array,
)
from isotherm.operators.rows import repartition_for_parallelism
from isotherm.operators.sizing import task_count
from isotherm.plans.layers import open_dataset
from isotherm.schemas import INDICATOR_SERIES_KEY, YEARS
from isotherm.session import get_shuffle_partitions
from isotherm.shipping import ship_library
from isotherm.sources.scratch import MaterializationScope, materialize

# Maximum number of metrics for which fits are broadcast. Each takes about 150 bytes.
MAX_BROADCAST_METRICS = 20_000


def complete_indicator_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values for every country, metric and year, and flag the estimates.

    ``reporting_countries`` is the number of countries a metric's estimates are based on. When it is
    low, as for a misspelled code, the estimates reflect little more than those countries' levels.
    """
    return complete_panel(open_dataset(spark, data_dir).table("staging.indicators"))


def complete_panel(
    indicators: DataFrame, *, rank: int = 10, passes: int = 8
) -> DataFrame:
    """Return one ``statistic`` per country, metric and year (``yr``), with its ``source``.

    The source is ``reported``, ``interpolated`` (between reported years), ``extended``
    (extrapolated along the model's trajectory from the nearest reported value) or ``estimated``
    (model only). Estimates are clamped to the metric's reported range plus a margin that shrinks as
    more countries report it, and are non-negative unless a reported value is negative. Countries
    and metrics with no values are omitted.
    """
    ship_library(indicators.sparkSession)
    has_values = array_max(year_values_array()).isNotNull()
    wide = materialize(aggregate_by_series(indicators.where(has_values)))
    series = wide.select(*INDICATOR_SERIES_KEY, year_values_array().alias("cells"))
    scales = materialize(_fit_metric_scales(series))
    residuals = transform("cells", _standardized_residual).alias("cells")
    series = lookup_join(series, scales, ["metric_code"])
    series = materialize(series.select(*INDICATOR_SERIES_KEY, residuals))

    initial_fit = f"transform(sequence(1, {rank}), n -> xxhash64(metric_code, n) / 2e19) || array(0D, 1D)"
    fits = scales.selectExpr("metric_code", f"{initial_fit} AS fit")
    basis = Basis.standard(rank)
    with MaterializationScope(indicators.sparkSession) as scope:
        assemble_countries = _make_country_assembler(series, scales.count(), scope)
        for _ in range(passes):
            fits = scope.store(_run_em_iteration(assemble_countries(fits), basis))
            if totals := fits.where("metric_code IS NULL").select("moments").collect():
                basis = Basis.of_moments(np.reshape(totals[0].moments, (rank + 2, -1)))
        countries = materialize(_infer_factors(assemble_countries(fits), basis))
        metrics = materialize(
            scales.join(fits.select("metric_code", "fit"), "metric_code")
        )

    source = (
        when(col("is_filled"), "interpolated").otherwise("reported").alias("source")
    )
    in_range = lookup_join(interpolate_years(wide), scales, ["metric_code"])
    in_range = in_range.select(
        *INDICATOR_SERIES_KEY, "yr", "statistic", source, "reporting_countries"
    )
    return in_range.union(
        _extrapolate_series(
            _predict_trajectories(
                countries.join(_series_endpoints(series), "country_name"), metrics
            )
        )
    )


def _fit_metric_scales(series: DataFrame) -> DataFrame:
    """Compute each metric's range, standard deviation and global trend.

    The last two use the linear or log scale, whichever is less skewed. Values are first divided by
    ``unit``, the metric's largest absolute value, so that squaring cannot overflow.
    """

    def fit_trend(value: Column) -> Column:
        slope = coalesce(regr_slope(value, "step"), lit(0.0))
        return struct(
            slope.alias("slope"),
            (avg(value) - slope * avg("step")).alias("intercept"),
            greatest(stddev_pop(value), lit(1e-9)).alias("spread"),
        )

    magnitude = greatest(
        array_max("cells"), -array_min("cells"), lit(sys.float_info.min)
    )
    units = series.groupBy("metric_code").agg(
        F.max(magnitude).alias("unit"), count("*").alias("reporting_countries")
    )
    cells = lookup_join(series, units, ["metric_code"])
    cells = cells.select(*units.columns, posexplode("cells").alias("step", "cell"))
    normalized = col("cell") / col("unit")
    log_value = log(normalized)
    use_log = (F.min(normalized) > 0) & (
        F.abs(skewness(log_value)) < F.abs(skewness(normalized))
    )
    scales = (
        cells.where("cell IS NOT NULL")
        .groupBy(units.columns)
        .agg(
            F.min(normalized).alias("lowest"),
            F.max(normalized).alias("highest"),
            use_log.alias("use_log"),
            when(use_log, fit_trend(log_value))
            .otherwise(fit_trend(normalized))
            .alias("trend"),
        )
    )
    return scales.select("*", "trend.*").drop("trend")


def _global_trend(step: Column) -> Column:
    return col("intercept") + col("slope") * step


def _standardized_residual(cell: Column, step: Column) -> Column:
    normalized = cell / col("unit")
    scaled = when(col("use_log"), log(normalized)).otherwise(normalized)
    return (scaled - _global_trend(step)) / col("spread")


def _to_original_units(residual: Column, step: Column) -> Column:
    scaled = _global_trend(step) + col("spread") * residual
    value = when(col("use_log"), exp(scaled)).otherwise(scaled)
    lowest = col("lowest")
    highest = col("highest")
    margin = 16 * (highest - lowest) / col("reporting_countries") ** 2
    lower_bound = greatest(lowest - margin, when(lowest >= 0, 0.0))
    return clamp(greatest(lower_bound, least(highest + margin, value)) * col("unit"))


def _make_country_assembler(
    series: DataFrame, metric_count: int, scope: MaterializationScope
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that joins metric fits to the series, producing one row per country.

    Each row holds the country's metric ``codes`` and their flattened ``cells`` and ``fits``. Cells
    are grouped once and reused across iterations, unless there are too many fits to broadcast.
    """

    def group_by_country(df: DataFrame, *columns: str) -> DataFrame:
        countries = df.repartition(task_count(series), "country_name").groupBy(
            "country_name"
        )
        nested = countries.agg(
            collect_list(struct("metric_code", *columns)).alias("own")
        )
        flatten_exprs = [f"flatten(own.{name}) AS {name}" for name in columns]
        return nested.selectExpr(
            "country_name", "own.metric_code AS codes", *flatten_exprs
        )

    def assemble_with_shuffle(fits: DataFrame) -> DataFrame:
        fits = fits.selectExpr("metric_code", "fit AS fits")
        return group_by_country(
            lookup_join(series, fits, ["metric_code"]), "cells", "fits"
        )

    if metric_count > MAX_BROADCAST_METRICS:
        return assemble_with_shuffle
    country_cells = scope.store(group_by_country(series, "cells"))

    def assemble_with_broadcast(fits: DataFrame) -> DataFrame:
        map_expr = "map_from_entries(collect_list(struct(metric_code, fit))) AS fit_of"
        fit_lookup = broadcast(
            fits.where("metric_code IS NOT NULL").selectExpr(map_expr)
        )
        fits_expr = "flatten(transform(codes, code -> fit_of[code])) AS fits"
        return country_cells.crossJoin(fit_lookup).selectExpr(
            *country_cells.columns, fits_expr
        )

    return assemble_with_broadcast


def _run_em_iteration(countries: DataFrame, basis: Basis) -> DataFrame:
    """Compute each metric's ``moments`` and updated ``fit``. A null code marks the totals row."""

    def accumulate_moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = defaultdict(float)
        for batch in batches:
            for _, codes, cells, fits in batch.itertuples(index=False):
                moments = FactorModel.of_fits(fits, basis).moments(
                    cells.reshape(len(codes), -1).T
                )
                for code, matrix in zip(
                    [*codes, None], [*moments, moments.sum(axis=0)], strict=True
                ):
                    sums[code] += matrix.ravel()
        if sums:
            yield pd.DataFrame(sums.items(), columns=["metric_code", "moments"])

    @pandas_udf("moments array<double>, fit array<double>")
    def merge_and_refit(partial_sums: pd.Series) -> pd.DataFrame:
        moments = np.stack([np.sum(parts, axis=0) for parts in partial_sums])
        return pd.DataFrame(
            {"moments": list(moments), "fit": list(refit_loadings(moments))}
        )

    sums = countries.mapInPandas(
        accumulate_moments, "metric_code string, moments array<double>"
    )
    sums = sums.groupBy("metric_code").agg(collect_list("moments").alias("parts"))
    return sums.select("metric_code", merge_and_refit("parts").alias("new")).select(
        "metric_code", "new.*"
    )


def _infer_factors(countries: DataFrame, basis: Basis) -> DataFrame:
    """Infer each country's ``factors``, flattened in year order."""

    def infer_country_factors(cells: np.ndarray, fits: np.ndarray) -> np.ndarray:
        model = FactorModel.of_fits(fits, basis)
        return basis.restore(model.factors(cells.reshape(-1, len(YEARS)).T)).ravel()

    @pandas_udf("array<double>")
    def infer_batch(batch_cells: pd.Series, batch_fits: pd.Series) -> pd.Series:
        return pd.Series(map(infer_country_factors, batch_cells, batch_fits))

    return countries.select(
        "country_name", infer_batch("cells", "fits").alias("factors")
    )


def _predict_trajectories(countries: DataFrame, metrics: DataFrame) -> DataFrame:
    """Predict the trajectory (``path``) of every country and metric pair.

    Countries are hashed into buckets (``lane``), and the metrics are replicated to every bucket.
    """

    @pandas_udf("array<double>")
    def predict(factors: pd.Series, fits: pd.Series) -> pd.Series:
        factors = np.stack(factors).reshape(len(fits), len(YEARS), -1)
        fits = np.stack(fits)
        return pd.Series(
            list(np.einsum("nyf,nf->ny", factors, fits[:, :-2]) + fits[:, [-2]])
        )

    num_buckets = get_shuffle_partitions(countries.sparkSession)
    countries = countries.withColumn(
        "lane", pmod(F.hash("country_name"), lit(num_buckets))
    )
    metrics = metrics.withColumn(
        "lane", explode(sequence(lit(0), lit(num_buckets - 1)))
    )
    pairs = repartition_for_parallelism(countries, "lane").join(metrics, "lane")
    return pairs.withColumn("path", predict("factors", "fit")).drop("factors", "fit")


def _series_endpoints(series: DataFrame) -> DataFrame:
    """Build a per-country map, ``ends``, from metric code to its first and last non-null cell."""

    def index_non_null(cell: Column, step: Column) -> Column:
        return when(cell.isNotNull(), struct(step.alias("step"), cell.alias("cell")))

    observed = transform("cells", index_non_null)
    endpoints = struct(
        array_min(observed).alias("head"), array_max(observed).alias("tail")
    )
    entries = series.select(
        "country_name", struct("metric_code", endpoints).alias("entry")
    )
    endpoints_by_code = map_from_entries(collect_list("entry")).alias("ends")
    return entries.groupBy("country_name").agg(endpoints_by_code)


def _extrapolate_series(trajectories: DataFrame) -> DataFrame:
    """Estimate years outside each series' reported range, anchored to the nearest endpoint.

    Endpoints are already joined per country, which avoids shuffling the country-metric pairs.
    """
    endpoints = try_element_at("ends", col("metric_code"))
    trajectories = trajectories.withColumns(
        {"head": endpoints["head"], "tail": endpoints["tail"]}
    ).drop("ends")
    yearly = trajectories.select("*", posexplode_outer("path").alias("step", "modeled"))
    offset = (
        "if(step < head.step, head.cell - path[head.step], tail.cell - path[tail.step])"
    )
    residual = expr(f"modeled + coalesce({offset}, 0)")
    return yearly.where("(step BETWEEN head.step AND tail.step) IS NOT TRUE").select(
        *INDICATOR_SERIES_KEY,
        (col("step") + YEARS[0]).alias("yr"),
        _to_original_units(residual, col("step")).alias("statistic"),
        when(isnull("head"), "estimated").otherwise("extended").alias("source"),
        "reporting_countries",
    )
