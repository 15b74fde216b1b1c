import zlib
from collections import Counter
from math import comb

import numpy as np
import pyarrow.parquet as pq

from isotherm.llm import reports, sharding
from isotherm.llm.sharding import (
    hypergeometric,
    partition_shard_counts,
    shuffle_into_shards,
)
from tests.llm.support import CLASHING_NAMES, documents, make_edge_case_rows, read_rows
from tests.support import assert_same_rows, collect_rows, settings


def assert_shards_balanced_and_contiguous(
    assignments: list[tuple[int, int]], n_shards: int
) -> None:
    assert sorted(assignments) == sorted(
        (i % n_shards, i // n_shards) for i in range(len(assignments))
    )


def test_samples_follow_hypergeometric_distribution():
    rng, n_trials = np.random.default_rng(0), 10_000
    observed = Counter(hypergeometric(7, 4, 6, rng) for _ in range(n_trials))
    for successes in range(7):
        probability = comb(7, successes) * comb(4, 6 - successes) / comb(11, 6)
        assert (
            abs(observed[successes] - n_trials * probability)
            <= 4 * (n_trials * probability) ** 0.5
        )


def test_shard_counts_have_exact_marginals_and_sampling_scales_to_billions_of_rows():
    rng = np.random.default_rng(0)
    partition_sizes = [0, 1, 500, 17, 9000]
    shard_counts = np.array(
        [
            partition_shard_counts(np.cumsum([0, *partition_sizes]), i, 4, seed=0)
            for i in range(5)
        ]
    )
    assert shard_counts.sum(axis=1).tolist() == partition_sizes
    assert shard_counts.sum(axis=0).tolist() == [2380, 2380, 2379, 2379]
    samples = [hypergeometric(10**10, 3 * 10**10, 120_000, rng) for _ in range(500)]
    assert abs(np.mean(samples) - 30_000) < 30 and abs(np.std(samples) - 150) < 20


def test_shuffle_is_uniform_and_independent_of_input_partitioning(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sharding, "PARTITION_ROWS", 700)
    spark.range(0, 6000, 1, 2).write.option("parquet.block.size", 4096).parquet(
        str(tmp_path / "rows")
    )
    input_df = spark.read.parquet(str(tmp_path / "rows"))
    assignments = np.array(sorted(collect_rows(shuffle_into_shards(input_df, 3))))
    assert_shards_balanced_and_contiguous(
        list(map(tuple, assignments[:, 1:].tolist())), 3
    )
    bin_counts = np.histogram2d(
        assignments[:, 0], 2000 * assignments[:, 1] + assignments[:, 2], bins=12
    )[0]
    # A chi-squared statistic with 121 degrees of freedom falls outside this range 1 in 10,000 times.
    assert 68 < ((bin_counts - bin_counts.mean()) ** 2 / bin_counts.mean()).sum() < 192

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        assert sorted(collect_rows(shuffle_into_shards(input_df, 3))) == list(
            map(tuple, assignments.tolist())
        )
    assert sorted(collect_rows(shuffle_into_shards(input_df, 3, seed=1))) != list(
        map(tuple, assignments.tolist())
    )


def test_writes_edge_case_rows_exactly_once_in_slot_order(spark, tmp_path):
    docs_df = documents(spark, make_edge_case_rows(), clashing=True).selectExpr(
        "*", "'old' AS shard", "0 AS Slot"
    )
    sharding.write_shards(shuffle_into_shards(docs_df, 5), str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(
        written_df.drop("shard", "slot"),
        [(*row, *CLASHING_NAMES) for row in make_edge_case_rows()],
    )
    assert_shards_balanced_and_contiguous(
        collect_rows(written_df.select("shard", "slot")), 5
    )
    for path in tmp_path.glob("shards/shard=*/*.parquet"):
        slots = pq.read_table(path, columns=["slot"])["slot"].to_pylist()
        assert slots == sorted(slots)


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(shuffle_into_shards(documents(spark, []), 8)) == []


def test_report_lists_document_sizes_checksums_and_shard_assignments(spark, sample_dir):
    report = collect_rows(reports.uniform_shards(spark, sample_dir))
    encoded_rows = [(doc_id, text.encode()) for doc_id, text in read_rows(sample_dir)]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows")
        for doc_id, text in encoded_rows
    ]
    assert_same_rows([row[:4] for row in report], expected)
    assert_shards_balanced_and_contiguous([row[4:6] for row in report], 8)
