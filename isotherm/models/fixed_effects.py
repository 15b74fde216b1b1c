"""Regression of indicators on temperature with country and year fixed effects."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    ceil,
    count,
    greatest,
    lit,
    pmod,
    when,
    xxhash64,
    zip_with,
)

from isotherm.operators.correlation import to_yearly_matrix
from isotherm.operators.country_years import join_series_with_temperature
from isotherm.operators.joins import lookup_join
from isotherm.plans.layers import open_dataset
from isotherm.schemas import YEARS
from isotherm.shipping import ship_library
from isotherm.sources.scratch import materialize

# Approximate number of countries in each partial aggregate of a metric.
COUNTRIES_PER_GROUP = 20_000

# Below this residual temperature variance, the effect is not identifiable.
MIN_RESIDUAL_VARIANCE = 1e-9

_UNITS = ["metric_code", "statistic_unit", "avg_temp_unit"]
_SUMS = (
    "metric_code string, statistic_unit double, avg_temp_unit double,"
    " countries bigint, by_year array<bigint>, products array<double>"
)
_EFFECT = {
    "metric_code": "string",
    "observation_count": "bigint",
    "country_count": "bigint",
    "year_count": "bigint",
    "change_per_degree": "double",
}


def temperature_effect_on_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each indicator's change per degree, controlling for country and year fixed effects.

    This is least squares with an intercept for each country and each year, over the years that have
    a value and all twelve months. The change is null if the intercepts fully explain temperature.

    Demeaning a country's series removes its intercept. The rest aggregates to one small matrix per
    metric, so the fit is exact, non-iterative and never collects a metric's observations.
    """
    dataset = open_dataset(spark, data_dir)
    series = join_series_with_temperature(
        dataset.table("staging.indicators"), dataset.table("modeled.country")
    )
    column_pairs = {"statistic": "avg_temp", "avg_temp": "statistic"}
    series = series.withColumns(
        {name: _mask_missing(name, other) for name, other in column_pairs.items()}
    )
    series = materialize(series.filter(array_max("statistic").isNotNull()))
    units = series.groupBy("metric_code").agg(
        ceil(count("*") / COUNTRIES_PER_GROUP).alias("groups"),
        *[_largest_magnitude(name).alias(f"{name}_unit") for name in column_pairs],
    )
    ship_library(spark)
    return (
        lookup_join(series, units, ["metric_code"])
        .withColumn("group", pmod(xxhash64("country"), "groups"))
        .groupBy("metric_code", "group")
        .applyInArrow(_compute_cross_products, _SUMS)
        .groupBy("metric_code")
        .applyInArrow(_estimate_effect, ", ".join(map(" ".join, _EFFECT.items())))
    )


def _mask_missing(values_col: str, mask_col: str) -> Column:
    return zip_with(
        values_col, mask_col, lambda value, other: when(other.isNotNull(), value)
    )


def _largest_magnitude(values_col: str) -> Column:
    return F.max(
        greatest(
            array_max(values_col), -array_min(values_col), lit(np.finfo(float).tiny)
        )
    )


def _compute_cross_products(series: pa.Table) -> pa.Table:
    """Compute one group's cross products of demeaned year dummies, temperatures and values."""
    x, y = (
        to_yearly_matrix(series[name].combine_chunks())
        / series[f"{name}_unit"][0].as_py()
        for name in ("avg_temp", "statistic")
    )
    observed = ~np.isnan(x)
    demeaned = np.nan_to_num(
        [values - np.nanmean(values, axis=1, keepdims=True) for values in (x, y)]
    )
    dummy_products = (
        np.diag(observed.sum(axis=0)) - (observed.T / observed.sum(axis=1)) @ observed
    )
    cross_terms = demeaned.sum(axis=1)
    flat = demeaned.reshape(2, -1)
    products = np.block([[dummy_products, cross_terms.T], [cross_terms, flat @ flat.T]])
    sums = {
        "countries": [len(x)],
        "by_year": [observed.sum(axis=0)],
        "products": [products.ravel()],
    }
    return pa.table({**series.select(_UNITS).slice(0, 1).to_pydict(), **sums})


def _estimate_effect(sums: pa.Table) -> pa.Table:
    """Partial out the year dummies from both variables, then regress the residuals."""
    code, value_unit, temp_unit = (sums[name][0].as_py() for name in _UNITS)
    country_count, yearly_counts, products = (
        sums[name].to_numpy().sum(axis=0)
        for name in ("countries", "by_year", "products")
    )
    products = products.reshape(len(YEARS) + 2, -1)
    cross_terms = products[-2:, :-2]
    inverse = np.linalg.pinv(products[:-2, :-2], rtol=1e-12, hermitian=True)
    sxx, sxy = (products[-2:, -2:] - cross_terms @ inverse @ cross_terms.T)[0].tolist()
    n_obs, slope = int(yearly_counts.sum()), None
    if sxx * temp_unit * temp_unit >= MIN_RESIDUAL_VARIANCE * n_obs:
        slope = sxy / sxx * (value_unit / temp_unit)
    row = (
        [code],
        [n_obs],
        [country_count],
        [np.count_nonzero(yearly_counts)],
        pa.array([slope], "f8"),
    )
    return pa.table(list(row), list(_EFFECT))
