from isotherm.plans import quality
from tests.support import assert_same_rows, month, reading, write_tables


def test_distinguishes_fahrenheit_and_sign_errors_from_other_outliers(spark, tmp_path):
    # Inject three errors: 21 Celsius recorded in Fahrenheit, a flipped sign and an unrepairable value.
    july_temps = [20.0 + n % 3 for n in range(30)] + [69.8, -20.5, 45.0]
    rows = [reading(month(1970 + n, 7), value) for n, value in enumerate(july_temps)]
    rows.append(reading(month(1970, 8), 70.0))
    repairs_df = quality.repair_city_readings(
        spark, write_tables(tmp_path, city_temps=rows + rows)
    )
    actual = repairs_df.select("average_temperature", "fault", "repaired_temp")
    expected = [
        (69.8, "fahrenheit", 21.0),
        (-20.5, "sign", 20.5),
        (70.0, "unexamined", None),
    ]
    assert_same_rows(actual, expected)


def test_name_variants_map_to_most_frequent_spelling(spark, tmp_path):
    names = [("Évry", "Arden")] * 3 + [
        ("EVRY ", "Arden"),
        ("Évry", "arden"),
        ("Evry", "Borland"),
    ]
    data_dir = write_tables(
        tmp_path, city_temps=[reading(None, None, *name) for name in names]
    )
    expected = [(*name, 1, "Évry", "Arden") for name in names[3:5]]
    assert_same_rows(quality.city_name_variants(spark, data_dir), expected)


def test_large_duplicate_group_aggregates_to_one_row_without_truncation(
    spark, tmp_path
):
    hot_key_rows = [
        reading(month(2000), float(n), country=f"country {n % 2}")
        for n in range(20_000)
    ]
    duplicate_rows = [
        reading(month(2000), float(n % 2), city="Elm") for n in range(100)
    ]
    groups_df = quality.city_duplicate_groups(
        spark, write_tables(tmp_path, city_temps=hot_key_rows + duplicate_rows)
    )
    actual = groups_df.select(
        "city", "record_count", "country_count", "records.average_temperature"
    )
    temps_by_country = [float(n) for start in (0, 1) for n in range(start, 20_000, 2)]
    assert_same_rows(
        actual, [("Ash", 20_000, 2, temps_by_country), ("Elm", 2, 1, [0.0, 1.0])]
    )
