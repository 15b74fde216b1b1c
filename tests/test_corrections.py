"""Test that corrections update the curated tables and propagate to reports and views."""

from datetime import date

import pytest

from isotherm.plans import builds, climate, curation, dashboards, modeling, revisions
from isotherm.sources import keyed_table
from tests.support import (
    assert_same_rows,
    make_indicator_row,
    make_timestamp,
    month,
    reading,
    collect_rows,
    stop_at_write,
    write_tables,
)

JANUARY = month(2000, 1)
FEBRUARY = month(2000, 2)
OLD = month(1900)
DEATHS = "SP.DYN.CDRT.IN"
DEATHS_LABEL = "Death rate, crude (per 1,000 people)"


def make_delivery(delivery_id, *args, **kwargs):
    return (delivery_id, make_timestamp(delivery_id), *reading(*args, **kwargs))


def make_revision(revision_id, year, statistic, label=DEATHS_LABEL):
    return (
        revision_id,
        make_timestamp(revision_id),
        date(year, 1, 1),
        "Arden",
        "XXX",
        label,
        DEATHS,
        statistic,
    )


@pytest.mark.parametrize(
    "small_changes_bytes", [0, 10**6], ids=["by period", "by broadcast"]
)
def test_correction_propagates_to_reports_and_views_and_persists_after_rebuild(
    spark, warehouse, tmp_path, monkeypatch, small_changes_bytes
):
    monkeypatch.setattr(keyed_table, "SMALL_CHANGES_BYTES", small_changes_bytes)
    rows = [reading(JANUARY, 10.0), reading(OLD, 1.0)]
    feed = [make_delivery(1, JANUARY, 20.0)]
    raw_dir = write_tables(
        tmp_path / "raw", city_temps=rows, major_city_temps=rows, city_feed=feed
    )
    curation.curate_city(spark, raw_dir, warehouse, snapshots=False)
    dashboards.MAJOR_CITIES.publish(warehouse)

    def read_view():
        return spark.table(
            warehouse.catalog_name("dashboards.v_major_city_temperature")
        )

    with stop_at_write("corrections/city"):
        revisions.upsert_city_readings(spark, raw_dir, warehouse)
    assert_same_rows(read_view().select("avg_temp"), [(1.0,), (10.0,)])

    revisions.upsert_city_readings(spark, raw_dir, warehouse)
    assert_same_rows(read_view().select("avg_temp"), [(1.0,), (20.0,)])
    world_df = climate.temperature_rollup(spark, warehouse.root).filter(
        "grain = 'world'"
    )
    assert_same_rows(
        world_df.select("decade_start", "mean_temp"), [(1900, 1.0), (2000, 20.0)]
    )

    rows.append(reading(FEBRUARY, 5.0))
    updated_dir = write_tables(
        tmp_path / "later", city_temps=rows, major_city_temps=rows
    )
    modeling.model_city(spark, updated_dir, warehouse, replace=True)
    curated_df = curation.curate_city(spark, updated_dir, warehouse, snapshots=False)
    assert_same_rows(
        curated_df, [(*row, 1) for row in (reading(JANUARY, 20.0), *rows[1:])]
    )
    assert_same_rows(read_view().select("avg_temp"), [(1.0,), (5.0,), (20.0,)])


def test_revisions_update_topic_tables_and_rebuild_refreshes_base_data(
    spark, warehouse, tmp_path
):
    def write_raw_tables(name, values_by_year):
        tables = {"indicator_revisions": [make_revision(1, 2000, 7.0)]}
        return write_tables(
            tmp_path / name,
            indicators=[make_indicator_row("Arden", DEATHS, values_by_year)],
            **tables
        )

    revisions.upsert_indicator_revisions(
        spark, write_raw_tables("first", {2000: 1.0}), warehouse
    )
    updated_dir = write_raw_tables("later", {2000: 1.0, 2001: 2.0})
    builds.audited_indicator_build(spark, updated_dir, warehouse)
    upserted_df = revisions.upsert_indicator_revisions(spark, updated_dir, warehouse)
    assert_same_rows(
        upserted_df.select("statistic", "revision_id"), [(7.0, 1), (2.0, None)]
    )
    assert_same_rows(
        warehouse.table("curated.life").select("statistic"), [(7.0,), (2.0,)]
    )


def test_refresh_reports_inserted_updated_and_deleted_values_once(
    spark, warehouse, tmp_path
):
    values_by_year = {2000: 1.0, 2001: 2.0, 2002: 3.0, 2003: 4.0}
    raw_dir = write_tables(
        tmp_path / "raw",
        city_temps=[
            reading(JANUARY, 10.0),
            reading(OLD, 1.0),
            reading(OLD, 1.0, "Minor"),
        ],
        major_city_temps=[reading(dt, None) for dt in (JANUARY, FEBRUARY, OLD)],
        city_feed=[
            make_delivery(1, JANUARY, 10.0),
            make_delivery(2, FEBRUARY, 6.0),
            make_delivery(3, OLD, None),
            make_delivery(4, OLD, 9.0, "Minor"),
        ],
        country_temps=[(JANUARY, 8.0, 0.1, "Arden")],
        indicators=[
            make_indicator_row("Arden", DEATHS, values, DEATHS_LABEL)
            for values in (values_by_year, {2000: 3.0})
        ],
        indicator_revisions=[
            make_revision(1, 2000, 5.0),
            make_revision(2, 2001, None),
            make_revision(3, 2002, 3.0, "renamed"),
            make_revision(4, 2003, 4.0),
        ],
    )
    assert_same_rows(
        dashboards.refresh_dashboards(spark, raw_dir, warehouse),
        [
            ("v_major_city_temperature", "Ash", FEBRUARY, None, 6.0),
            ("v_major_city_temperature", "Ash", OLD, 1.0, None),
            ("v_crude_death_rate", "Arden", month(2000), 2.0, 5.0),
            ("v_crude_death_rate", "Arden", month(2001), 2.0, None),
            ("v_crude_death_rate", "Arden", month(2002), 3.0, None),
        ],
    )
    assert collect_rows(dashboards.refresh_dashboards(spark, raw_dir, warehouse)) == []
