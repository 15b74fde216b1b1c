"""Tests that shuffles and task counts scale with input size without changing results."""

import re

import pytest

from isotherm.jobs import JOBS
from isotherm.models import completion, homogenization
from isotherm.operators import audits, sizing, stretches
from isotherm.plans import builds, places
from isotherm.plans.layers import open_dataset
from isotherm.sources import keyed_table
from isotherm.sources.csv_files import write_csv
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    make_indicator_row,
    make_timestamp,
    month,
    physical_plan,
    reading,
    recorded_writes,
    collect_rows,
    settings,
    get_reference_sql,
    write_tables,
)


def collect_job_plans(job: str, spark, data_dir: str, *args) -> str:
    """Return the physical plans of a job's writes and result, with auto-broadcast disabled."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with recorded_writes() as plans:
            result_df = JOBS[job](spark, data_dir, *args)
        return "\n".join([*plans.values(), physical_plan(result_df)])


def test_later_pass_processes_only_linked_series(spark):
    series_df = spark.range(10).selectExpr("struct(id) AS series")
    links_df = spark.sql(
        "SELECT struct(1L AS id) AS series, struct(7L AS id) AS neighbour"
    )
    assert_same_rows(
        homogenization._filter_linked_series(series_df, links_df).select("series.id"),
        [(1,), (7,)],
    )


def assert_no_shuffle_by_month(plans: str) -> None:
    """Assert that the plans contain hash shuffles, but none keyed on both location and month."""
    shuffles = re.findall(r"Exchange hashpartitioning.*", plans)
    assert shuffles
    assert [
        s for s in shuffles if "dt#" in s and re.search(r"\b(city|country|state)#", s)
    ] == []


@pytest.fixture
def crowded(monkeypatch):
    """Lower the skew threshold so small tables have both skewed and non-skewed time buckets."""
    monkeypatch.setattr(stretches, "is_small", lambda df: False)
    monkeypatch.setattr(stretches, "CROWDED_ROWS", 20)


def test_infill_partitions_by_country_year_unless_skewed(spark, tmp_path, request):
    cities = [("Ash", "Arden", 30), ("Elm", "Arden", 28), ("Oak", "Borland", 40)]
    rows = [
        reading(month(2000, n), float(n * length % 17), city, country)
        for city, country, length in cities
        for n in range(1, length)
        if n != length // 2
    ]
    data_dir = write_tables(tmp_path, city_temps=rows)
    assert_no_shuffle_by_month(collect_job_plans("infill_city_months", spark, data_dir))
    expected_rows = collect_rows(JOBS["infill_city_months"](spark, data_dir))
    request.getfixturevalue("crowded")
    skewed_df = JOBS["infill_city_months"](spark, data_dir)
    assert "Union" in physical_plan(skewed_df)
    assert_same_rows(skewed_df, expected_rows, tolerance=0)


def test_model_city_shuffles_each_source_once(spark, awkward_dir):
    plans = collect_job_plans("model_city", spark, awkward_dir)
    assert_no_shuffle_by_month(plans)
    assert len(re.findall(r"\bExchange ", plans)) == 2


def test_partition_count_scales_with_input_size(spark, tmp_path, monkeypatch):
    data_dir = write_tables(tmp_path, city_temps=[reading(month(2000), 1.0)])
    size_bytes = (tmp_path / "city_temps.parquet").stat().st_size
    monkeypatch.setattr(sizing, "TASK_BYTES", size_bytes / 512)
    assert ", 512), REPARTITION" in physical_plan(
        open_dataset(spark, data_dir).table("modeled.city")
    )


def test_model_city_splits_skewed_buckets_without_changing_results(
    spark, awkward_dir, crowded
):
    modeled_df = open_dataset(spark, awkward_dir).table("modeled.city")
    assert "Union" in physical_plan(modeled_df)
    assert_matches_sql(modeled_df, awkward_dir, get_reference_sql("model_city"))


def test_key_audit_avoids_shuffle_by_month(spark, awkward_dir):
    assert_no_shuffle_by_month(
        collect_job_plans("audit_temperature_keys", spark, awkward_dir)
    )


def test_monthly_key_counts_distinguish_days_and_nulls(spark):
    dates = [
        month(2000),
        month(2000),
        month(2000).replace(day=2),
        month(2000, 12),
        None,
        None,
    ]
    df = make_df(
        spark,
        "city_temps",
        [reading(dt, 1.0, c) for dt in dates for c in ("Ash", None)],
    )
    counts_df = audits.key_counts(
        df, ["city", "dt"], monthly=True, undated=df["dt"].isNull()
    )
    assert collect_rows(counts_df) == [(12, 8, 4, 4)]


def test_build_reads_gzipped_sources_and_avoids_shuffle_by_month(
    spark, warehouse, tmp_path
):
    rows = [
        reading(month(2000), 1.0, "two\nlines"),
        reading(month(2000), 2.0, country="Borland"),
    ]
    sources = {"city_temps": rows, "country_temps": [(month(2000), 1.0, 0.1, "Arden")]}
    for name in (*sources, "major_city_temps", "state_temps", "globe_temps"):
        source_df = make_df(spark, name, sources.get(name, []))
        write_csv(source_df, f"{tmp_path}/{name}.csv", compression="gzip")
    with recorded_writes() as plans:
        builds.build_temperatures(str(tmp_path), warehouse, multiline=True)
    assert_no_shuffle_by_month("\n".join(plans.values()))
    assert_same_rows(warehouse.table("staging.city"), rows)
    audit_df = warehouse.table("audit.curated_temperatures").select(
        "table_name", "countryless_count"
    )
    assert_same_rows(audit_df, [("city", 1), ("state", 0), ("country", None)])


def test_curation_avoids_shuffle_by_month_unless_skewed(spark, awkward_dir, request):
    assert_no_shuffle_by_month(collect_job_plans("curate_city", spark, awkward_dir))
    request.getfixturevalue("crowded")
    assert_matches_sql(
        JOBS["curate_city"](spark, awkward_dir),
        awkward_dir,
        get_reference_sql("curate_city"),
    )


def test_place_ids_are_assigned_without_join_despite_hash_collision(
    spark, warehouse, tmp_path, monkeypatch
):
    original_hash_fn = places._hashed_place
    monkeypatch.setattr(
        places, "_hashed_place", lambda seed: original_hash_fn(seed) * min(seed, 1)
    )
    rows = [
        reading(month(2000), 1.0, at=coords)
        for coords in [("1N", None), (None, "1N"), (None, None)]
    ]
    with recorded_writes() as plans:
        data_dir = write_tables(tmp_path / "raw", city_temps=rows)
        hierarchy_df = places.build_place_hierarchy(spark, data_dir, warehouse)
    assert len(set(collect_rows(hierarchy_df.select("place_id")))) == 4
    (plan,) = [plan for path, plan in plans.items() if "/normalized/readings/" in path]
    assert "Join" not in plan and "Exchange" not in plan


def test_large_upsert_avoids_sort_merge_join(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(keyed_table, "SMALL_CHANGES_BYTES", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        merged_df = JOBS["upsert_city_readings"](spark, awkward_dir)
        assert "SortMergeJoin" not in physical_plan(merged_df)
        assert_matches_sql(
            merged_df, awkward_dir, get_reference_sql("upsert_city_readings")
        )


def test_panel_is_not_reshuffled_on_each_fitting_pass(spark, monkeypatch):
    rows = [
        make_indicator_row(
            f"land {n}",
            code,
            {year: n + year % 7 * len(code) for year in range(1990, 1996)},
        )
        for n in range(5)
        for code in ("A", "BB", "CCC")[n % 2 :]
    ]
    indicators_df = make_df(spark, "indicators", rows)
    with recorded_writes() as plans:
        panel_df = completion.complete_panel(indicators_df, rank=2, passes=2)
    pass_plans = [plan for plan in plans.values() if "MapInPandas" in plan]
    assert len(pass_plans) == 2
    assert not any("hashpartitioning(country_name" in plan for plan in pass_plans)
    monkeypatch.setattr(completion, "MAX_BROADCAST_METRICS", 0)
    assert_same_rows(
        completion.complete_panel(indicators_df, rank=2, passes=2), panel_df
    )


def test_reference_audit_avoids_shuffle_by_month(spark, awkward_dir):
    plans = collect_job_plans("audit_temperature_references", spark, awkward_dir)
    # Ignore these grouping sets: each row is a count by either country or month, never both.
    grouping_sets_pattern = r"country#\d+, dt#\d+, spark_grouping_id"
    assert_no_shuffle_by_month(re.sub(grouping_sets_pattern, "value", plans))


def test_gridding_avoids_shuffle_by_month(spark, awkward_dir):
    assert_no_shuffle_by_month(
        collect_job_plans("gridded_land_temperature", spark, awkward_dir)
    )


def test_city_country_join_partitions_by_year(spark, awkward_dir, request):
    job = "city_vs_country_uncertainty"
    assert_no_shuffle_by_month(collect_job_plans(job, spark, awkward_dir))
    request.getfixturevalue("crowded")
    assert_matches_sql(
        JOBS[job](spark, awkward_dir), awkward_dir, get_reference_sql(job)
    )


def test_rollup_avoids_shuffle_by_month(spark, awkward_dir):
    assert_no_shuffle_by_month(
        collect_job_plans("temperature_rollup", spark, awkward_dir)
    )


def test_precise_cities_join_partitions_by_year(spark, awkward_dir, request):
    job = "precise_cities"
    assert_no_shuffle_by_month(collect_job_plans(job, spark, awkward_dir))
    request.getfixturevalue("crowded")
    assert_matches_sql(
        JOBS[job](spark, awkward_dir), awkward_dir, get_reference_sql(job)
    )


def test_drop_orphan_readings_avoids_shuffle_by_month(spark, awkward_dir):
    assert_no_shuffle_by_month(
        collect_job_plans("drop_orphan_readings", spark, awkward_dir)
    )


def test_views_apply_large_change_sets_without_sort_merge_anti_join(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "SMALL_CHANGES_BYTES", 0)
    feed = [(1, make_timestamp(), *reading(month(2000), 1.0))]
    revisions = [
        (
            sequence_number,
            make_timestamp(),
            month(2000),
            "India",
            "XXX",
            "label",
            code,
            1.0,
        )
        for sequence_number, code in enumerate(["SP.DYN.TO65.MA.ZS", "SP.POP.TOTL"])
    ]
    corrections_dir = write_tables(
        tmp_path, city_feed=feed, indicator_revisions=revisions
    )
    plans = collect_job_plans("refresh_dashboards", spark, corrections_dir)
    assert "LeftAnti" in plans and not re.search("SortMergeJoin.*LeftAnti", plans)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        changed_df = JOBS["refresh_dashboards"](spark, awkward_dir)
        assert_matches_sql(
            changed_df, awkward_dir, get_reference_sql("refresh_dashboards")
        )
