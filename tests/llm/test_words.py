import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from isotherm.llm import parcels
from isotherm.llm.arrays import SortedHashMap, iter_blocks
from isotherm.llm.joins import salted_left_join
from isotherm.llm.labelled import sample_per_label
from isotherm.llm.locators import ensure_parquet_path
from isotherm.llm.words import Words
from tests.llm.support import binary, split_words
from tests.support import assert_same_rows, physical_plan

TEXTS = st.lists(st.text("ab\x00é \t\n\x0b\x1c ", max_size=90), min_size=1, max_size=5)


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 6))
def test_window_hashes_are_equal_iff_words_are_equal(texts, width):
    texts = [*texts, "y" * 64 + "1 " + "y" * 64 + "2 " + "y" * 64 + "1"]
    words = Words(binary(["cut off", *texts]).slice(1))
    tokenized = [split_words(text) for text in texts]
    assert words.counts().tolist() == [len(tokens) for tokens in tokenized]
    windows = [
        tuple(tokens[n : n + width])
        for tokens in tokenized
        for n in range(len(tokens) - width + 1)
    ]
    hashes = words.windows(width)[1].tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


def test_iter_blocks_never_splits_a_text():
    texts = ["ab", "", "c" * 9, "de", "fg", "h"]
    blocks = [
        [text.decode() for text in block.to_pylist()]
        for block in iter_blocks(binary(texts), 4)
    ]
    assert blocks == [["ab", ""], ["c" * 9], ["de", "fg"], ["h"]]


@pytest.mark.parametrize("size", [0, 1, 1000])
def test_sorted_hash_map_matches_dict_lookup(size):
    keys = 3 * np.arange(size) - 50
    lookup_keys = np.arange(-100, 4000)
    reference = dict(zip(keys.tolist(), range(size), strict=True))
    actual = SortedHashMap(keys, np.arange(size)).get(lookup_keys, -1)
    assert actual.tolist() == [reference.get(key, -1) for key in lookup_keys.tolist()]


@pytest.mark.parametrize("values", [[], [7], [2**63 - 1, -(2**63), 0, 5, 5]])
def test_pack_unpack_round_trip(values):
    columns = np.array([values, values[::-1]], np.int64)
    assert parcels.unpack(parcels.pack(*columns), 2).tolist() == columns.tolist()


def test_salted_left_join_matches_left_join_and_uses_salt_column(spark):
    skewed_df = spark.range(300).selectExpr("id", "if(id < 200, 0, id) AS key")
    lookup_df = spark.range(250).selectExpr("id AS key", "-id AS value")
    joined_df = salted_left_join(skewed_df, lookup_df, ["key"], "id")
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", "left"))
    assert "lane" in physical_plan(joined_df)


def test_sample_is_bounded_per_label_and_independent_of_partitioning(spark):
    df = spark.range(3000).selectExpr(
        "id AS doc_id",
        "CASE WHEN id < 4 THEN 'rare' WHEN id > 9 THEN 'usual' END AS kind",
    )
    sample_df = sample_per_label(df, "kind", 100)
    label_counts = dict(sample_df.groupBy("kind").count().collect())
    assert label_counts == {"rare": 4, "usual": pytest.approx(100, abs=30)}
    assert_same_rows(sample_df, sample_per_label(df.repartition(5), "kind", 100))


def test_ensure_parquet_path_reuses_source_only_for_untransformed_reads(
    spark, tmp_path
):
    path = str(tmp_path / "with space")
    spark.range(10).repartition(2).write.parquet(path)
    source_df = spark.read.parquet(path)
    assert ensure_parquet_path(source_df).endswith(path)
    assert (
        spark.read.parquet(ensure_parquet_path(source_df.filter("id > 6"))).count() == 3
    )
