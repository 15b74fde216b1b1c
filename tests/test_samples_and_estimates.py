import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from isotherm.operators.sampling import sample_series
from isotherm.plans import audits, climate, exploration
from isotherm.schemas import CITY_SERIES_KEY
from tests.support import (
    assert_same_rows,
    make_df,
    month,
    reading,
    collect_rows,
    run_sql,
)


@pytest.fixture(params=["sample", "awkward"])
def folder(request, data_root, awkward_dir) -> str:
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.01")


def city_rows(data_dir) -> list[tuple]:
    return collect_rows(run_sql(data_dir, "FROM city_temps"))


def test_preview_returns_ten_source_rows(spark, folder):
    preview = Counter(collect_rows(exploration.preview_city_rows(spark, folder)))
    assert preview.total() == 10
    assert preview <= Counter(city_rows(folder))


def test_stratified_sample_keeps_all_rows_for_ten_percent_of_series_per_country(
    spark, folder
):
    rows = city_rows(folder)
    sample = collect_rows(exploration.sample_city_series(spark, folder))
    sampled_keys = {row[3:5] for row in sample}
    series_counts = Counter(country for _, country in {row[3:5] for row in rows})
    assert Counter(c for _, c in sampled_keys) == {
        c: math.ceil(n / 10) for c, n in series_counts.items()
    }
    assert_same_rows(sample, [row for row in rows if row[3:5] in sampled_keys])


def test_sample_depends_on_seed_not_row_order_or_series_length(spark):
    rows = [reading(month(2000), 1.0, city=f"city {n}") for n in range(300)]
    shuffled_rows = random.Random(1).sample(rows + rows[:50] * 9, 750)

    def sample_cities(readings, seed):
        city_df = make_df(spark, "city_temps", readings)
        sample_df = sample_series(city_df, CITY_SERIES_KEY, ["country"], 10, seed)
        return {row["city"] for row in sample_df.collect()}

    assert (
        sample_cities(rows, seed=1)
        == sample_cities(shuffled_rows, seed=1)
        != sample_cities(rows, seed=2)
    )


def test_approx_quantile_rank_error_is_within_one_percent(spark, folder):
    temps_by_country = defaultdict(list)
    for _, temperature, _, _, country, *_ in city_rows(folder):
        if temperature is not None:
            temps_by_country[country].append(temperature)
    estimates = collect_rows(climate.approx_temperature_quantiles(spark, folder))
    assert {row[:2] for row in estimates} == {
        (country, len(v)) for country, v in temps_by_country.items()
    }
    for country, count, *quantiles in estimates:
        sorted_temps = sorted(temps_by_country[country])
        for probability, value in zip([0.05, 0.5, 0.95], quantiles, strict=True):
            assert value in sorted_temps
            assert bisect_left(sorted_temps, value) <= (probability + 0.01) * count
            assert bisect_right(sorted_temps, value) >= (probability - 0.01) * count


def test_approx_cardinalities_are_within_five_percent(spark, folder):
    estimates = collect_rows(audits.approx_staging_profile(spark, folder))
    assert len({row[:2] for row in estimates}) == 27
    for table, column, row_count, estimate in estimates:
        column_expr = f"(dt, {table.split('_')[-2]})" if column == "(key)" else column
        query = f"SELECT count(*), count(DISTINCT {column_expr}) FROM {table}"
        ((expected_row_count, distinct_count),) = collect_rows(run_sql(folder, query))
        assert row_count == expected_row_count
        assert estimate == pytest.approx(distinct_count, rel=0.05, abs=2)
