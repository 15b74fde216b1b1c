"""Compare every job that has reference SQL against that SQL on three datasets."""

import re
from functools import partial

import pytest

from isotherm.jobs import JOBS
from isotherm.session import run_concurrently
from tests.support import (
    assert_matches_sql,
    physical_plan,
    collect_rows,
    run_sql,
    get_reference_sql,
)

SLOW_OPERATORS = re.compile("CartesianProduct|NestedLoopJoin|BatchEvalPython")

# Near the antipode, rounding error in a great-circle distance can reach a fraction of a metre.
TOLERANCES = {"nearest_major_city": 1e-3}

# Jobs with a guaranteed output order, mapped to (sort columns, descending).
SORT_ORDERS = {
    "north_america_city_means": (["total_avg"], False),
    "warm_country_months": (["average_temperature"], True),
    "uncertain_major_city_months": (["average_temperature_uncertainty"], True),
    "us_state_uncertainty": (["temperature_uncertainty"], False),
    "globe_since_1830": (["land_average_temperature"], False),
    "fertility_1972": (["yr_1972"], True),
    "state_globe_max": (["dt", "state"], False),
    "state_country_means": (["dt"], False),
    "major_city_means": (["dt"], False),
    "globe_extremes": (["land_temp"], False),
    "state_max_since_2000": (["dt"], False),
    "least_uncertain_cities": (["city"], False),
    "more_uncertain_than_texas": (["dt", "state"], False),
    "male_survival_vs_temp": (["dt"], False),
    "death_rate_vs_temp": (["dt"], False),
    "india_population_vs_temp": (["dt"], False),
}


@pytest.fixture(scope="module")
def datasets(sample_dir, awkward_dir, empty_dir) -> dict[str, str]:
    return {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}


@pytest.mark.parametrize("name", [name for name in JOBS if get_reference_sql(name)])
def test_job_matches_reference_sql(spark, datasets, name):
    def check_dataset(data_dir: str) -> None:
        result = JOBS[name](spark, data_dir)
        assert not SLOW_OPERATORS.search(physical_plan(result))
        assert_matches_sql(
            result, data_dir, get_reference_sql(name), TOLERANCES.get(name, 1e-9)
        )

    run_concurrently(
        spark, [partial(check_dataset, data_dir) for data_dir in datasets.values()]
    )


@pytest.mark.parametrize("name", [name for name in JOBS if get_reference_sql(name)])
def test_reference_sql_returns_rows_on_edge_case_data(datasets, name):
    assert run_sql(datasets["awkward"], get_reference_sql(name)).num_rows > 0


@pytest.mark.parametrize("name", [name for name in JOBS if not get_reference_sql(name)])
def test_job_without_reference_sql_has_stable_schema(spark, datasets, name):
    edge_case_df, empty_df = (
        JOBS[name](spark, datasets[key]) for key in ("awkward", "empty")
    )
    assert edge_case_df.dtypes == empty_df.dtypes
    assert len(collect_rows(edge_case_df)) >= len(collect_rows(empty_df))


@pytest.mark.parametrize("name", SORT_ORDERS)
def test_job_output_is_sorted(spark, datasets, name):
    columns, descending = SORT_ORDERS[name]
    rows = JOBS[name](spark, datasets["awkward"]).collect()
    keys = [
        [(row[column] is not None, row[column]) for column in columns] for row in rows
    ]
    assert len(keys) > 1
    assert keys == sorted(keys, reverse=descending)
