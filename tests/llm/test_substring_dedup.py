import numpy as np
import pytest

from isotherm.llm import reports, reports_sql
from isotherm.llm.count_min import CountMinSketch
from isotherm.llm.locators import ensure_parquet_backed
from isotherm.llm.substring_dedup import assign_buckets, remove_repeated_passages
from tests.llm.support import (
    run_corpus_sql,
    documents,
    make_edge_case_rows,
    generate_random_text,
    split_words,
)
from tests.support import assert_same_rows, physical_plan, collect_rows


def reference_substring_dedup(rows, window_words: int) -> list[tuple]:
    tokenized_docs = [(row[0], split_words(row[1])) for row in rows]
    windows_per_doc = [
        [
            " ".join(words[i : i + window_words])
            for i in range(len(words) - window_words + 1)
        ]
        for _, words in tokenized_docs
    ]
    min_doc_ids = {}
    for (doc_id, _), doc_windows in zip(tokenized_docs, windows_per_doc, strict=True):
        for window in doc_windows if doc_id is not None else ():
            min_doc_ids[window] = min(doc_id, min_doc_ids.get(window, doc_id))
    results = []
    for (doc_id, words), doc_windows in zip(
        tokenized_docs, windows_per_doc, strict=True
    ):
        duplicate_starts = [
            i
            for i, window in enumerate(doc_windows)
            if doc_id is not None and min_doc_ids[window] < doc_id
        ]
        removed_positions = {
            i + offset for i in duplicate_starts for offset in range(window_words)
        }
        deduplicated_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        results.append((doc_id, deduplicated_text, len(words), len(removed_positions)))
    return results


def test_merged_sketch_has_no_false_negatives_and_few_false_positives():
    items = (
        np.random.default_rng(0).integers(0, 200_000, size=(4, 5000)).astype(np.uint64)
        << 8
    )
    count_min = CountMinSketch(slices=3, width=60_000)
    sketches = [count_min.sketch(batch) for batch in items]
    merged = [
        count_min.merge({i: sketch[slice_id] for i, sketch in enumerate(sketches)})
        for slice_id in range(3)
    ]
    responses = [
        {slice_id: merged[slice_id][i] for slice_id in range(3)} for i in range(4)
    ]
    is_flagged = np.array(
        [count_min.maybe_repeated(*pair) for pair in zip(items, responses, strict=True)]
    )
    values, counts = np.unique_counts(items)
    is_repeated = np.isin(items, values[counts > 1])
    assert is_flagged[is_repeated].all() and is_flagged[~is_repeated].mean() < 0.02


def test_removes_only_full_window_matches_from_later_documents(spark):
    rows = [
        (3, "x a\tb  c y a b c d"),
        (1, "a b c a b c"),
        (2, "a b z b c"),
        (4, "b c d"),
        (5, "A b c"),
    ]
    assert_same_rows(
        remove_repeated_passages(documents(spark, rows), window_words=3),
        [
            (1, "a b c a b c", 6, 0, []),
            (2, "a b z b c", 5, 0, []),
            (3, "x y d", 9, 6, [{"start": 1, "stop": 4}, {"start": 5, "stop": 8}]),
            (4, "", 3, 3, [{"start": 0, "stop": 3}]),
            (5, "A b c", 3, 0, []),
        ],
    )


@pytest.mark.parametrize(
    "bundle_bytes, counters_per_byte", [(10**7, 1.5), (1500, 1.5), (4000, 0.001)]
)
def test_result_is_independent_of_bucket_and_sketch_size(
    spark, bundle_bytes, counters_per_byte
):
    shared_passage = generate_random_text(0, 12)
    rows = [
        (
            n * 7 % 90,
            f"{generate_random_text(n, n % 9)} {shared_passage}\n{generate_random_text(n % 20, n % 31)}",
        )
        for n in range(90)
    ]
    result_df = remove_repeated_passages(
        documents(spark, rows), 6, bundle_bytes, counters_per_byte
    )
    assert_same_rows(
        result_df.drop("removed_spans"), reference_substring_dedup(rows, 6)
    )


@pytest.mark.parametrize(
    "rows",
    [make_edge_case_rows(), [(1, None), (2, " ")], []],
    ids=["odd", "blank", "empty"],
)
def test_edge_case_inputs_match_reference(spark, rows):
    result_df = remove_repeated_passages(documents(spark, rows, clashing=True))
    assert_same_rows(
        result_df.drop("removed_spans"), reference_substring_dedup(rows, 50)
    )


def test_identical_rows_are_balanced_across_buckets_and_deduplicated_consistently(
    spark,
):
    rows = (
        [(5, generate_random_text(1, 8))] * 300
        + [(None, generate_random_text(1, 8))] * 300
        + [(6, generate_random_text(1, 9))] * 200
    )
    docs_df = ensure_parquet_backed(documents(spark, rows))
    bucket_sizes = collect_rows(assign_buckets(docs_df, 8).groupBy("recipient").count())
    assert max(size for _, size in bucket_sizes) < 170
    result_df = remove_repeated_passages(docs_df, 6, bundle_bytes=5000)
    assert_same_rows(
        result_df.drop("removed_spans"), reference_substring_dedup(rows, 6)
    )


def test_report_matches_reference_sql_and_shuffles_texts_once(spark, sample_dir):
    report_df = reports.substring_dedup(spark, sample_dir)
    assert_same_rows(report_df, run_corpus_sql(sample_dir, reports_sql.SUBSTRING_DEDUP))
    assert physical_plan(report_df).count("FileScan") == 1
