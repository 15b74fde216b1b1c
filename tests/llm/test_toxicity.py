from collections import Counter
from dataclasses import replace
from itertools import combinations
from statistics import mean

import numpy as np
import pytest

from isotherm.llm import reports
from isotherm.llm.precedents import SpanVotes, count_span_votes
from isotherm.llm.spans import extract_spans
from isotherm.llm.string_kernel import DECAY, NystromFeatureMap, fit_linear_svm
from isotherm.llm.toxicity import (
    drop_toxic,
    fit_on_documents,
    fit_on_sentences,
    toxicity,
)
from tests.llm.support import (
    CLASHING_NAMES,
    binary,
    documents,
    make_edge_case_rows,
    generate_random_text,
    read_rows,
    write_corpus,
)
from tests.support import assert_same_rows, collect_rows

# These insults and the sentences that contain them are synthetic test data.
INSULTS = ["blorfhead", "snargwit", "dweezil"]
LETTERS = "abdefghiklmnorstuwz"


def reference_kernel(first: str, second: str) -> float:
    def subsequence_weights(word: str) -> Counter:
        padded, weights = f" {word} ".encode(), Counter()
        for i, j, k in combinations(range(len(padded)), 3):
            weights[padded[i], padded[j], padded[k]] += float(DECAY) ** (k - i - 2)
        return weights

    def dot(a: Counter, b: Counter) -> float:
        return sum(weight * b[key] for key, weight in a.items())

    a = subsequence_weights(first)
    b = subsequence_weights(second)
    return dot(a, b) / (dot(a, a) * dot(b, b)) ** 0.5


@pytest.fixture(scope="module")
def machine(spark):
    rows = [(generate_random_text(n, 12, LETTERS), 0) for n in range(1500)] + [
        (None, 1),
        ("unsure", None),
    ]
    rows += [
        (
            f"{generate_random_text(n, 12, LETTERS)} {INSULTS[n % 3]} {generate_random_text(-n, 1)}",
            1,
        )
        for n in range(60)
    ]
    return fit_on_sentences(
        spark.createDataFrame(rows, "sentence string, toxic int").coalesce(2)
    )


def test_kernel_sums_over_all_gapped_subsequences():
    landmarks = ["cat", "cart", "banana", "größe"]
    words = ["cat", "a", "bandana", "xyz", "grüße"]
    expected = [
        [reference_kernel(word, landmark) for landmark in landmarks] for word in words
    ]
    assert NystromFeatureMap(binary(landmarks)).kernel(binary(words)) == pytest.approx(
        np.array(expected), abs=1e-5
    )


def test_nystrom_matches_exact_svm_when_all_examples_are_landmarks():
    words = ["cat", "cart", "coat", "dog", "doing"]
    labels = np.array([1, 1, 1, -1, -1])
    features = np.linalg.cholesky(
        [[reference_kernel(a, b) for a in words] for b in words]
    )
    weights, bias = fit_linear_svm(features, labels, np.full(5, 3.0))
    dual_coefs = 3.0 * labels * np.maximum(1 - labels * (features @ weights + bias), 0)
    assert [*weights, bias] == pytest.approx(
        [*(dual_coefs @ features), dual_coefs.sum()]
    )
    model = NystromFeatureMap(binary(words)).fit(binary(words), labels, np.full(5, 3.0))
    assert model.margins(binary(words)) == pytest.approx(
        features @ weights + bias, abs=1e-4
    )


def test_extract_spans_merges_spelled_out_words_and_splits_long_words():
    spans, offsets = extract_spans(
        binary(["You, B.a-D  Ü b e l! so x", "y", "", "0123456789" * 3])
    )
    long_word_spans = ["012345678901234567890123", "234567890123456789"]
    assert [span.decode() for span in spans.to_pylist()] == [
        "you",
        "bad",
        "übel",
        "so",
        "x",
        "y",
        *long_word_spans,
    ]
    assert offsets.tolist() == [0, 5, 6, 6, 8]


def test_detects_obfuscated_insults_and_insults_in_long_documents(spark, machine):
    obfuscated = [
        "BLORFHEAD!",
        "b l o r f h e a d",
        "s.n.a.r.g.w.i.t",
        "snarxgwit",
        "dweeezil",
        "blo_rf7head",
    ]
    rows = [
        (
            1,
            f"{generate_random_text(9000, 20, LETTERS)} {insult} {generate_random_text(9001, 20, LETTERS)}",
        )
        for insult in obfuscated
    ]
    rows += [(1, f"{generate_random_text(9002, 50_000)} dweezil")] + [
        (0, generate_random_text(n, 50, LETTERS)) for n in range(5000, 5050)
    ]
    scores = collect_rows(documents(spark, rows).select("doc_id", toxicity(machine)))
    assert [score >= 0.5 for _, score in scores] == [bool(label) for label, _ in scores]


def test_single_flagged_span_is_overridden_only_by_similar_non_toxic_examples(
    spark, machine
):
    examples = [(f"text {n}", 0, b"dweezil") for n in range(3)] + [
        ("rude", 1, b"dweezils")
    ]
    examples += [("one wrong label", 0, b"snargwit")] * 3 + [("harmless", 0, None)]
    examples = spark.createDataFrame(
        examples, "text string, toxic int, span binary"
    ).coalesce(1)
    span_votes = count_span_votes(examples, 3)
    assert span_votes == SpanVotes((b"dweezil", b"dweezils", b"snargwit"), (3, -1, 1))

    texts = [
        "so dweezil",
        "",
        "dweezila",
        "dweezil dweezil",
        "so snargwit",
        "blorfhead so",
    ]
    scores = replace(machine, precedents=span_votes).scores(binary(texts)).to_numpy()
    assert (scores >= 0.5).tolist() == [False, False, False, True, True, True]
    assert machine.lone_offences(binary(texts)).to_pylist() == [
        b"dweezil",
        None,
        b"dweezila",
        None,
        b"snargwit",
        b"blorfhead",
    ]


def test_drop_toxic_preserves_non_toxic_edge_case_rows_and_columns(spark, machine):
    rows = (
        make_edge_case_rows() + [(5, "snargwit", None), (None, "you dweezil", "en")] * 2
    )
    filtered_df = drop_toxic(documents(spark, rows, clashing=True), machine)
    assert_same_rows(
        filtered_df, [(*row, *CLASHING_NAMES) for row in make_edge_case_rows()]
    )
    no_words_df = documents(spark, [(1, None), (2, "?!")])
    assert collect_rows(no_words_df.select(toxicity(machine))) == [(0.0,)] * 2
    assert collect_rows(drop_toxic(documents(spark, []), machine)) == []


@pytest.mark.parametrize(
    "labels", [[], [(5, 1), (8, 1), (None, 0), (7, None), (404, 0)]]
)
def test_drops_nothing_when_training_data_lacks_a_class(spark, labels):
    docs_df = documents(spark, make_edge_case_rows(), clashing=True)
    model = fit_on_documents(
        docs_df, spark.createDataFrame(labels, "doc_id bigint, toxic int").coalesce(1)
    )
    assert drop_toxic(docs_df, model).count() == len(make_edge_case_rows())


def test_report_is_accurate_on_held_out_documents_without_label_leakage(
    spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.01")
    report = collect_rows(reports.toxicity_scores(spark, data_dir))
    labels = dict(read_rows(data_dir, "labels", ["doc_id", "toxic"]))
    held_out = {
        doc_id: predicted
        for doc_id, is_held_out, _, predicted in report
        if is_held_out and doc_id in labels
    }
    assert (
        mean(predicted == labels[doc_id] for doc_id, predicted in held_out.items())
        > 0.95
    )

    flipped_labels = [
        (doc_id, 1, label ^ (doc_id in held_out)) for doc_id, label in labels.items()
    ]
    flipped_dir = write_corpus(tmp_path, read_rows(data_dir), flipped_labels)
    assert_same_rows(
        reports.toxicity_scores(spark, flipped_dir), report, tolerance=1e-5
    )
