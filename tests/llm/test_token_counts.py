import numpy as np
import pytest

from isotherm.llm import bpe, reports
from isotherm.llm.token_counts import length_histogram
from tests.llm.support import documents, make_edge_case_rows, read_rows
from tests.llm.test_bpe import encode_with_reference, load_reference_tokenizer
from tests.support import assert_same_rows, collect_rows


def reference_token_counts(rows) -> np.ndarray:
    return np.array(
        [
            len(ids)
            for ids in encode_with_reference(
                load_reference_tokenizer(), [row[1] for row in rows]
            )
        ]
    )


def test_histogram_statistics_match_reference_on_edge_cases(spark):
    lengths = reference_token_counts(make_edge_case_rows())
    histogram = length_histogram(
        documents(spark, make_edge_case_rows(), clashing=True),
        bpe.load_tokenizer(spark),
    )
    assert (histogram.total_docs, histogram.total_tokens) == (
        len(lengths),
        lengths.sum(),
    )

    probabilities = [0.0, 0.25, 0.3, 0.5, 0.99, 1.0]
    limits = [0, 1, 4096, 20_000, int(lengths.max()), 10**12]
    quantiles = np.quantile(lengths, probabilities, method="inverted_cdf").tolist()
    assert_same_rows(
        histogram.quantiles(probabilities),
        list(zip(probabilities, quantiles, strict=True)),
    )
    expected_totals = [
        (n, int((lengths > n).sum()), int(np.minimum(lengths, n).sum())) for n in limits
    ]
    assert_same_rows(histogram.truncated_totals(limits), expected_totals)
    assert histogram.every_limit().count() == lengths.max() + 1


def test_empty_table_returns_zero_totals_and_empty_results(spark):
    histogram = length_histogram(documents(spark, []), bpe.load_tokenizer(spark))
    assert (histogram.total_docs, histogram.total_tokens) == (0, 0)
    for result_df in (
        histogram.quantiles([0.5]),
        histogram.truncated_totals([8]),
        histogram.every_limit(),
    ):
        assert collect_rows(result_df) == []
    with pytest.raises(ValueError, match="between 0 and 1"):
        histogram.quantiles([50])


def test_report_covers_every_context_limit(spark, sample_dir):
    lengths = reference_token_counts(read_rows(sample_dir))
    report = (
        reports.token_length_histogram(spark, sample_dir)
        .toArrow()
        .sort_by("context_limit")
    )
    limits = np.arange(lengths.max() + 1)[:, None]
    assert report["context_limit"].to_pylist() == limits.ravel().tolist()
    assert report["n_docs"].to_pylist() == np.bincount(lengths).tolist()
    assert (
        report["truncated_docs"].to_pylist() == (lengths > limits).sum(axis=1).tolist()
    )
    assert (
        report["tokens_kept"].to_pylist()
        == np.minimum(lengths, limits).sum(axis=1).tolist()
    )
    assert (
        0.5
        in report["quantiles"][np.quantile(lengths, 0.5, method="inverted_cdf")].as_py()
    )
