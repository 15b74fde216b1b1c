"""Evaluate the models on held-out data."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, when

from isotherm.models import (
    clustering,
    completion,
    fixed_effects,
    forecasting,
    homogenization,
    infilling,
    regression,
)
from isotherm.operators.reshape import unpivot_years
from isotherm.plans.layers_sql import (
    MONTHLY_VALUES,
    SERIES_READINGS,
    YEARLY_TEMPERATURES,
    cells,
    yearly_measure_sql,
)
from isotherm.schemas import YEAR_COLUMNS, YEARS
from isotherm.sources.raw import read_raw
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    make_indicator_row,
    month,
    reading,
    collect_rows,
    run_sql,
    get_reference_sql,
    write_tables,
)

SERIES_KEY = ["city", "country"]


@pytest.fixture(scope="module")
def larger_dir(data_root) -> str:
    return str(data_root / "sf0.01")


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def test_climate_clusters_converge_and_outperform_temperature_bins(spark, larger_dir):
    query = f"""
        SELECT city, country, month(dt) AS month, avg(average_temperature) AS mean
        FROM {SERIES_READINGS} GROUP BY ALL
    """
    means = run_sql(larger_dir, query).to_pandas()
    profiles = means.pivot(index=SERIES_KEY, columns="month", values="mean").dropna()
    result = (
        to_pandas(clustering.climate_types(spark, larger_dir))
        .set_index(SERIES_KEY)
        .sort_index()
    )
    assert list(result.index) == list(profiles.index)
    assert np.allclose(result["mean_temp"], profiles.mean(axis=1))

    def compute_inertia(groups):
        return (
            ((profiles - profiles.groupby(groups).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    labels = result["climate_type"]
    centroids = profiles.groupby(labels).mean().to_numpy()
    nearest_centroid = (
        ((profiles.to_numpy()[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    )
    assert set(labels) == set(range(6))
    assert (nearest_centroid == labels).mean() >= 0.98
    assert compute_inertia(labels) <= compute_inertia(
        pd.qcut(result["mean_temp"], 6, labels=False)
    )


def test_clustering_separates_distinct_climates_despite_dirty_rows(spark, tmp_path):
    def make_year_readings(city, level, slope):
        return [
            reading(month(2000, n), level + slope * abs(n - 7), city)
            for n in range(1, 13)
        ]

    climates = [(level, slope) for level in (-20.0, 5.0, 30.0) for slope in (0.0, -2.0)]
    rows = [
        row
        for climate_id, (level, slope) in enumerate(climates)
        for city_id in range(climate_id + 1)
        for row in make_year_readings(
            f"{climate_id} {city_id}", level + city_id / 10, slope
        )
    ]
    dirty_rows = [
        *rows[:5],
        *make_year_readings(None, 90.0, 0.0),
        *make_year_readings("partial", 90.0, 0.0)[1:],
    ]
    dirty_rows += [reading(None, 90.0, "0 0"), reading(month(2001), None, "0 0")]
    clustered = clustering.climate_types(
        spark, write_tables(tmp_path, city_temps=rows + dirty_rows)
    ).collect()
    assert {row["city"] for row in clustered} == {row[3] for row in rows}
    assert len({row["climate_type"] for row in clustered}) == 6
    assert len({(row["city"][0], row["climate_type"]) for row in clustered}) == 6


@pytest.mark.parametrize("shapes", [1, 4, 6, 9])
def test_clustering_separates_equal_mean_profiles_by_shape(spark, shapes):
    profiles = [
        [float(m == n) for m in range(12)] for n in [0] * 30 + list(range(shapes))
    ]
    df = spark.createDataFrame(
        [(p, 1 / 12) for p in profiles], ["profile", "mean_temp"]
    )
    clustered = clustering.cluster_profiles(df, 6).collect()
    assert {row["climate_type"] for row in clustered} == set(range(min(shapes, 6)))
    assert (
        len({(tuple(row["profile"]), row["climate_type"]) for row in clustered})
        == shapes
    )


def test_life_expectancy_model_matches_least_squares_fit_on_training_years(
    spark, larger_dir
):
    features = [*regression.INDICATOR_FEATURES, "avg_temp"]
    tables = [
        yearly_measure_sql(name)
        for name in (regression.LABEL, *regression.INDICATOR_FEATURES)
    ]
    query = f"FROM {' NATURAL JOIN '.join([*tables, YEARLY_TEMPERATURES])}"
    examples = run_sql(larger_dir, query).to_pandas().assign(one=1.0)
    train = examples[examples["yr"] <= 2005]
    test = examples[examples["yr"] > 2005]
    weights, *_ = np.linalg.lstsq(train[[*features, "one"]], train[regression.LABEL])
    expected = test[["country", "yr", regression.LABEL]].assign(
        predicted=test[[*features, "one"]] @ weights
    )
    result = regression.life_expectancy_model(spark, larger_dir)
    assert_same_rows(
        result, list(expected.itertuples(index=False, name=None)), tolerance=1e-4
    )


def test_prediction_is_finite_with_single_training_example(spark, tmp_path):
    codes = ["SP.DYN.LE00.IN", "SP.DYN.TFRT.IN", "SP.DYN.IMRT.IN", "SP.URB.TOTL.IN.ZS"]
    data_dir = write_tables(
        tmp_path,
        indicators=[
            make_indicator_row("Arden", code, {2005: 60.0, 2006: 70.0})
            for code in codes
        ],
        country_temps=[(month(year), 9.0, 0.1, "Arden") for year in (2005, 2006)],
    )
    assert_same_rows(
        regression.life_expectancy_model(spark, data_dir), [("Arden", 2006, 70.0, 60.0)]
    )


def test_predictions_are_finite_with_extreme_values(spark, tmp_path):
    codes = ["SP.DYN.LE00.IN", "SP.DYN.TFRT.IN", "SP.DYN.IMRT.IN", "SP.URB.TOTL.IN.ZS"]
    years = range(1995, 2009)
    series = {
        code: {y: 1.0 + y * (n + 2) % 7 for y in years} for n, code in enumerate(codes)
    }
    series[codes[0]][1999], series[codes[1]][2000], series[codes[2]][2007] = (
        1e200,
        1e200,
        -1e308,
    )
    data_dir = write_tables(
        tmp_path,
        indicators=[
            make_indicator_row("Arden", code, values) for code, values in series.items()
        ],
        country_temps=[(month(year), year % 5.0, 0.1, "Arden") for year in years],
    )
    predictions = collect_rows(regression.life_expectancy_model(spark, data_dir))
    assert [math.isfinite(row[-1]) for row in predictions] == [True] * 3


@pytest.mark.parametrize("dataset", ["larger_dir", "awkward_dir"])
def test_temperature_effect_matches_dummy_variable_regression(
    spark, request, monkeypatch, dataset
):
    monkeypatch.setattr(fixed_effects, "COUNTRIES_PER_GROUP", 10)
    data_dir = request.getfixturevalue(dataset)
    query = f"""
        SELECT metric_code, country, yr, avg_temp, avg(statistic) AS statistic
        FROM {cells()} JOIN {YEARLY_TEMPERATURES} ON country = country_name AND yr = year(dt)
        WHERE month_count = 12 GROUP BY ALL
    """
    actual = to_pandas(fixed_effects.temperature_effect_on_indicators(spark, data_dir))
    metrics = run_sql(data_dir, query).to_pandas().groupby("metric_code")
    assert sorted(actual["metric_code"]) == sorted(metrics.groups)
    for code, *counts, coefficient in actual.itertuples(index=False):
        rows = metrics.get_group(code)
        assert counts == [len(rows), rows["country"].nunique(), rows["yr"].nunique()]
        dummies = pd.get_dummies(rows[["country", "yr"]].astype(str)).to_numpy(float)
        variables = rows[["avg_temp", "statistic"]].to_numpy()
        x, y = (variables - dummies @ np.linalg.lstsq(dummies, variables)[0]).T
        expected = x @ y / (x @ x) if x @ x >= 1e-9 * len(x) else math.nan
        tolerance = 1e-10 * rows["statistic"].abs().max()
        assert coefficient == pytest.approx(expected, abs=tolerance, nan_ok=True)


def test_infilling_matches_sql_and_outperforms_climatology(spark, sample_dir):
    query = f"""
        WITH known AS {MONTHLY_VALUES}, months AS (
            SELECT city, country,
                   unnest(generate_series(min(dt), max(dt), INTERVAL 1 MONTH))::DATE AS dt
            FROM known GROUP BY city, country
        ), normals AS (
            SELECT *, avg(temperature) OVER (
                PARTITION BY city, country, month(dt)
                ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW) normal
            FROM months LEFT JOIN known USING (city, country, dt)
        )
        SELECT *, normal + coalesce(avg(temperature - normal) OVER (
            PARTITION BY country, dt
            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
        ), 0) AS estimate
        FROM normals
    """
    expected = run_sql(sample_dir, query)
    assert_same_rows(
        infilling.infill_city_months(spark, sample_dir), expected.drop("normal")
    )
    observed = expected.to_pandas().dropna()
    mae = (
        observed[["estimate", "normal"]]
        .sub(observed["temperature"], axis=0)
        .abs()
        .mean()
    )
    assert mae["estimate"] < mae["normal"]


def test_forecasts_outperform_seasonal_mean(spark, larger_dir):
    query = f"""
        SELECT city, country, dt, temperature,
               avg(temperature) FILTER (year(dt) < 2011) OVER season AS predicted
        FROM {MONTHLY_VALUES} WINDOW season AS (PARTITION BY city, country, month(dt))
        QUALIFY year(dt) >= 2011 AND count(*) FILTER (year(dt) < 2011) OVER season >= 5
    """
    baseline = run_sql(larger_dir, query)
    forecasts = forecasting.forecast_city_temperatures(spark, larger_dir).toArrow()
    assert_same_rows(forecasts.drop("predicted"), baseline.drop("predicted"))

    def compute_mae(table):
        return np.abs(np.subtract(table["predicted"], table["temperature"])).mean()

    assert compute_mae(forecasts) < compute_mae(baseline)


def test_forecast_extrapolates_trend_without_data_leakage(spark, tmp_path):
    rows = [reading(month(2000 + n, 7), 20 + n / 10) for n in range(11)]
    data_dir = write_tables(
        tmp_path, city_temps=[*rows, reading(month(2012, 7), -99.0)]
    )
    expected = [("Ash", "Arden", date(2012, 7, 1), -99.0, 21.2)]
    assert_same_rows(forecasting.forecast_city_temperatures(spark, data_dir), expected)


@pytest.fixture(scope="module")
def stations(tmp_path_factory):
    """Return a synthetic dataset's path and injected jumps; weather and trend are per country."""
    rng = np.random.default_rng(1)
    jumps = {
        ("Arden", 0): {100: 2.0},
        ("Arden", 1): {110: -1.2, 260: 3.0},
        ("Bor", 0): {200: 2.5},
    }
    steps = np.arange(360)
    rows = []
    injected_jumps = []
    for country, count in {"Arden": 12, "Bor": 2, "Corve": 1}.items():
        weather = 8 * np.sin(steps * math.pi / 6) + rng.normal(size=360) + steps / 200
        for station_id in range(count):
            city, coords = f"city {station_id}", (f"{10 + station_id // 2}N", "20E")
            observed_steps = steps[(steps + station_id) % 37 > 0].tolist()
            values = weather + station_id + rng.normal(scale=0.15, size=360)
            values[rng.integers(360)] += 40
            for step, shift in jumps.get((country, station_id), {}).items():
                values[step:] += shift
                first_observed = min(n for n in observed_steps if n >= step)
                injected_jumps.append(
                    (city, country, month(1980, first_observed + 1), shift)
                )
            rows += [
                reading(month(1980, n + 1), values[n], city, country, coords)
                for n in observed_steps
            ]
    rows.append(reading(month(2000), 1.0, "unplaced", at=(None, None)))
    return (
        write_tables(tmp_path_factory.mktemp("stations"), city_temps=rows),
        injected_jumps,
    )


def test_detects_injected_jumps_without_false_positives(spark, stations):
    data_dir, injected_jumps = stations
    actual = homogenization.city_series_jumps(spark, data_dir).select(
        *SERIES_KEY, "dt", "shift"
    )
    assert_same_rows(actual, injected_jumps, tolerance=0.2)


def test_homogenization_adjusts_earlier_months_to_latest_level(spark, stations):
    data_dir, injected_jumps = stations
    expected = []
    for city, country, dt, value in collect_rows(
        run_sql(data_dir, f"FROM {MONTHLY_VALUES}")
    ):
        shift = math.fsum(
            j[3] for j in injected_jumps if j[:2] == (city, country) and j[2] > dt
        )
        expected.append((city, country, dt, value, shift, value + shift))
    result = homogenization.homogenize_city_series(spark, data_dir)
    assert_same_rows(result.drop("witnesses", "is_settled"), expected, tolerance=0.2)
    untested_df = result.where(
        "witnesses = 0 AND year(dt) BETWEEN 1982 AND 2007 OR NOT is_settled"
    )
    assert collect_rows(untested_df.select("city")) == [("unplaced",)]


def test_detects_jumps_across_borders_and_when_nearest_stations_lack_history(
    spark, tmp_path
):
    rng = np.random.default_rng(2)
    weather = rng.normal(size=360)

    def make_station_rows(city, country, latitude, start_step=0, jump_step=360):
        values = (
            weather
            + rng.normal(scale=0.15, size=360)
            + 3.0 * (np.arange(360) >= jump_step)
        )
        coords = (f"{latitude}N", "20E")
        return [
            reading(month(1980, n + 1), values[n], city, country, coords)
            for n in range(start_step, 360)
        ]

    rows = make_station_rows("moved", "Arden", 10, jump_step=290) + make_station_rows(
        "lone", "Borland", 14, jump_step=100
    )
    for n in range(8):
        rows += make_station_rows(f"young {n}", "Arden", 10 + n / 100, start_step=320)
        rows += make_station_rows(f"old {n}", "Arden", 12 + n / 10) if n < 4 else []
    data_dir = write_tables(tmp_path, city_temps=rows)
    expected = [
        ("moved", month(1980, 291), 3.0, True),
        ("lone", month(1980, 101), 3.0, True),
    ]
    actual = homogenization.city_series_jumps(spark, data_dir).select(
        "city", "dt", "shift", "is_settled"
    )
    assert_same_rows(actual, expected, tolerance=0.2)
    single_pass_df = homogenization.homogenize_city_series(
        spark, data_dir, max_passes=1
    )
    assert collect_rows(
        single_pass_df.where("city = 'old 0'").select("is_settled").distinct()
    ) == [(False,)]


def test_completion_outperforms_baselines_on_held_out_series_and_years(
    spark, larger_dir
):
    indicators_df = read_raw(spark, larger_dir, "indicators")
    key_cols = ["country_name", "metric_code", "yr"]
    bucket = pmod(F.hash("country_name", "metric_code"), 10)
    masked_cols = {
        YEAR_COLUMNS[y]: when(bucket != 1, col(YEAR_COLUMNS[y])) for y in YEARS[-15:]
    }
    train_df = indicators_df.where(bucket != 0).withColumns(masked_cols)
    panel = (
        to_pandas(completion.complete_panel(train_df)).set_index(key_cols).sort_index()
    )
    assert panel.index.is_unique and np.isfinite(panel["statistic"]).all()

    observed = to_pandas(unpivot_years(indicators_df).withColumn("yr", F.year("dt")))
    ground_truth = observed.groupby(key_cols)["statistic"].mean().reindex(panel.index)
    reported = panel["statistic"].where(panel["source"] == "reported")

    def compute_scaled_mae(estimate, source):
        errors = (estimate - ground_truth).abs() / ground_truth.groupby(
            "metric_code"
        ).transform("std")
        return errors[panel["source"] == source].mean()

    global_median = reported.groupby(key_cols[1:]).transform("median")
    forward_filled = reported.groupby(key_cols[:2]).ffill()
    assert compute_scaled_mae(
        panel["statistic"], "estimated"
    ) < 0.5 * compute_scaled_mae(global_median, "estimated")
    assert compute_scaled_mae(
        panel["statistic"], "extended"
    ) < 0.7 * compute_scaled_mae(forward_filled, "extended")


def test_imputes_missing_series_from_correlated_metrics_despite_dirty_rows(spark):
    def make_series(country_id, code):
        latent_factor = {year: country_id + (year - 1960) / 10 for year in YEARS}
        slope = {"A": 1.0, "B": -2.0, "C": 3.0, "FLAT": 0.0}[code]
        return {year: slope * value - 5 for year, value in latent_factor.items()}

    keys = [(n, code) for n in range(40) for code in ("A", "B", "C", "FLAT")]
    rows = [
        make_indicator_row(f"land {n}", c, make_series(n, c))
        for n, c in keys
        if n != 30 or c < "C"
    ]
    dirty_rows = [
        rows[0],
        make_indicator_row(None, "A", {2000: 1e9}),
        make_indicator_row("land 1", None, {2000: 1e9}),
    ]
    dirty_rows += [
        make_indicator_row("land 30", "C", {}),
        make_indicator_row("land 2", "typo", {2000: 0.0}),
    ]
    panel = completion.complete_panel(make_df(spark, "indicators", rows + dirty_rows))
    expected = [
        ("land 30", code, year, value, "estimated")
        for code in ("C", "FLAT")
        for year, value in make_series(30, code).items()
    ]
    estimates_df = panel.where("source <> 'reported' AND reporting_countries > 1")
    assert_same_rows(estimates_df.drop("reporting_countries"), expected, tolerance=1.0)


def test_completion_preserves_known_values_and_fills_all_gaps(spark, sample_dir):
    panel = completion.complete_indicator_panel(spark, sample_dir)
    known_df = panel.where("source IN ('reported', 'interpolated')")
    known_df = known_df.withColumn("is_filled", col("source") == "interpolated")
    known_df = known_df.drop("source", "reporting_countries")
    assert_matches_sql(known_df, sample_dir, get_reference_sql("fill_indicator_gaps"))
    year_counts_df = (
        panel.where("metric_code = 'SP.POP.TOTL'").groupBy("country_name").count()
    )
    assert collect_rows(year_counts_df.select("count").distinct()) == [(len(YEARS),)]


def test_completion_imputes_and_extrapolates_sparse_metric(spark):
    def make_series(country_id, slope, years=YEARS):
        return {year: slope * (country_id + (year - 1960) / 10 - 5) for year in years}

    slopes = {"A": 1.0, "B": -2.0, "HUGE": 1e200}
    rows = [
        make_indicator_row(str(n), code, make_series(n, slopes[code]))
        for n in range(100)
        for code in slopes
    ]
    rows += [
        make_indicator_row(str(n), "RARE", make_series(n, 3.0, YEARS[:40]))
        for n in (10, 35, 60, 85)
    ]
    panel = to_pandas(completion.complete_panel(make_df(spark, "indicators", rows)))
    assert len(panel) == 100 * 4 * len(YEARS)
    sparse_metric = panel[panel["metric_code"] == "RARE"]
    assert set(sparse_metric["reporting_countries"]) == {4}
    assert set(sparse_metric["source"]) == {"reported", "extended", "estimated"}
    ground_truth = 3 * (
        sparse_metric["country_name"].astype(int)
        + (sparse_metric["yr"] - 1960) / 10
        - 5
    )
    assert (
        sparse_metric["statistic"] - ground_truth.clip(lower=0)
    ).abs().max() < 0.15 * ground_truth.std()


def test_completion_handles_thousands_of_metrics(spark):
    rows = [
        make_indicator_row(f"land {n % 3}", f"code {n}", {2000: 1.0, 2001: float(n)})
        for n in range(2100)
    ]
    panel = completion.complete_panel(make_df(spark, "indicators", rows), passes=2)
    assert panel.where("abs(statistic) < 1e9").count() == 3 * 2100 * len(YEARS)
