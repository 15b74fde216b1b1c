from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from isotherm.metrics import TOPIC_CODES
from isotherm.operators import audits, cleaning, reshape
from isotherm.sources.raw import read_raw
from tests.support import (
    assert_same_rows,
    make_df,
    make_indicator_row,
    month,
    reading,
    collect_rows,
    settings,
)

MAY = month(2000, 5)


def globe(spark, *max_temps):
    rows = [
        (month(1900, n), 8.0, 0.1, max_temp, *[None] * 5)
        for n, max_temp in enumerate(max_temps, 1)
    ]
    return make_df(spark, "globe_temps", rows)


def test_cutoff_month_is_excluded(spark):
    months = [month(1755, 8), month(1755, 9), month(1755, 10), None]
    filtered_df = cleaning.filter_after_cutoff(
        make_df(spark, "city_temps", [reading(dt, 1.0) for dt in months])
    )
    assert collect_rows(filtered_df) == [reading(month(1755, 10), 1.0)]


def test_same_name_cities_deduplicate_to_one_intact_row(spark):
    rows = [
        reading(MAY, 1.0, country="Borland", margin=0.1),
        reading(MAY, 9.0, country="Arden", margin=0.9),
        reading(MAY, 5.0, city="Elm"),
    ]
    assert_same_rows(
        cleaning.one_per_city_month(make_df(spark, "city_temps", rows)), rows[1:]
    )


def test_deduplication_is_idempotent_and_independent_of_partitioning(
    spark, awkward_dir
):
    city_df = read_raw(spark, awkward_dir, "city_temps")
    deduplicated_df = cleaning.one_per_city_month(city_df)
    assert_same_rows(
        cleaning.one_per_city_month(city_df.repartition(7)), deduplicated_df
    )
    assert_same_rows(cleaning.one_per_city_month(deduplicated_df), deduplicated_df)


def test_major_city_flag_is_one_or_null_and_ignores_country(spark):
    rows = [
        reading(MAY, 1.0),
        reading(MAY, 2.0, country="Borland"),
        reading(MAY, 3.0, city=None),
    ]
    major_city_rows = [
        reading(MAY, None),
        reading(MAY, 7.0),
        rows[2],
        reading(MAY, 4.0, city="Elm"),
    ]
    flagged_df = cleaning.flag_major_cities(
        *[make_df(spark, "city_temps", r) for r in (rows, major_city_rows)]
    )
    assert_same_rows(flagged_df, [(*rows[0], 1), (*rows[1], 1), (*rows[2], None)])


def test_string_measures_round_half_away_from_zero(spark):
    cleaned_df = cleaning.clean_global_temperatures(
        globe(spark, "7.125", "0.0000000005", "-0.0000000005", None)
    )
    max_temps = [
        row["land_max_temperature"] for row in cleaned_df.orderBy("dt").collect()
    ]
    assert max_temps == [Decimal("7.125"), Decimal("1e-9"), Decimal("-1e-9"), None]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_non_numeric_string_measure_raises(spark, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        with pytest.raises(
            PySparkException, match="land_max_temperature is not a decimal"
        ):
            cleaning.clean_global_temperatures(globe(spark, "1.5", "abc")).collect()


def test_unpivot_keeps_zeros_and_drops_only_nulls(spark):
    populated_row = (
        *make_indicator_row("Arden", "A", {1960: 0.0, 2015: -2.5})[:-1],
        9.0,
    )
    wide_df = make_df(
        spark, "indicators", [populated_row, make_indicator_row("Arden", "B", {})]
    )
    expected = [(date(1960, 1, 1), 0.0), (date(2015, 1, 1), -2.5)]
    assert (
        collect_rows(reshape.unpivot_years(wide_df).select("dt", "statistic"))
        == expected
    )
    assert [row["records"] for row in reshape.nest_years(wide_df).collect()] == [
        expected,
        [],
    ]


def test_unpivot_skips_missing_year_columns(spark):
    wide_df = make_df(
        spark, "indicators", [make_indicator_row("Arden", "A", {1960: 1.0, 1961: 2.0})]
    )
    long_df = reshape.unpivot_years(wide_df.drop("yr_1960"))
    assert collect_rows(long_df.select("dt", "statistic")) == [(date(1961, 1, 1), 2.0)]


def test_survival_code_matches_two_topics_and_unknown_codes_match_none(spark):
    codes = ["SP.DYN.TO65.MA.ZS", "sp.pop.totl", None]
    wide_df = make_df(
        spark, "indicators", [make_indicator_row("Arden", code, {}) for code in codes]
    )
    topic_counts = {
        topic: reshape.filter_by_topic(wide_df, topic).count() for topic in TOPIC_CODES
    }
    assert topic_counts == {"health": 1, "life": 1, "population": 0, "urban": 0}


def test_null_counts_as_a_key_value(spark):
    df = spark.createDataFrame([(1, "a"), (1, None), (1, None)], "n int, s string")
    assert collect_rows(audits.key_counts(df, ["n", "s"])) == [(3, 2, 1)]


def test_null_foreign_keys_are_unmatched_and_duplicate_parents_do_not_fan_out(spark):
    keys_by_table = {
        "child": ["a", "b", "b", None],
        "parent": ["a", "a", None],
        "empty": [],
    }
    tables = {
        name: spark.createDataFrame([(key,) for key in keys], "s string")
        for name, keys in keys_by_table.items()
    }
    foreign_keys = [
        ("child", "s", "parent"),
        ("empty", "s", "parent"),
        ("parent", "s", "empty"),
    ]
    foreign_keys.append(("child", "s", "empty"))
    counts_df = audits.unmatched_counts(
        tables.get, [audits.ForeignKey(*fk) for fk in foreign_keys]
    )
    expected = [(4, 3), (0, 0), (3, 3), (4, 4)]
    assert_same_rows(
        counts_df,
        [(*fk, *counts) for fk, counts in zip(foreign_keys, expected, strict=True)],
    )
