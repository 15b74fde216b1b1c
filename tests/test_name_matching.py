import random

import pytest

from isotherm.operators.name_matching import fuzzy_match_names
from tests.support import assert_same_rows


def edit_distance(a: str, b: str) -> int:
    costs = list(range(len(b) + 1))
    for row, x in enumerate(a, 1):
        prev_costs, costs = costs, [row]
        for column, y in enumerate(b):
            costs.append(
                min(
                    prev_costs[column] + (x != y),
                    prev_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def names(spark, values):
    return spark.createDataFrame([(value,) for value in values], "name string")


@pytest.mark.parametrize(
    ("max_edits", "bucket_limit"), [(2, 1000), (2, 3), (2, 0), (1, 3)]
)
def test_fuzzy_matching_agrees_with_brute_force(spark, max_edits, bucket_limit):
    rng = random.Random(bucket_limit)

    def generate_names(count):
        stems = [
            "".join(rng.choices("abcж\U0001f30d", k=rng.randrange(9)))
            for _ in range(count)
        ]
        return {stem + rng.choice(["", "land"]) for stem in stems}

    def find_best_match(name):
        distance, match = min(
            (edit_distance(name, candidate), candidate) for candidate in known_names
        )
        return (name, match, distance) if distance <= max_edits else (name, None, None)

    query_names = generate_names(250)
    known_names = generate_names(150)
    actual = fuzzy_match_names(
        names(spark, query_names),
        names(spark, known_names),
        max_edits,
        bucket_limit=bucket_limit,
    )
    assert_same_rows(
        actual, [find_best_match(name) for name in query_names - known_names]
    )


def test_normalized_name_variants_match_with_zero_distance(spark):
    query_df = names(spark, ["Åland", " ALAND", " ALAND", None])
    actual = fuzzy_match_names(query_df, names(spark, ["åland", "Åland", None]))
    assert_same_rows(actual, [(" ALAND", "Åland", 0)])
