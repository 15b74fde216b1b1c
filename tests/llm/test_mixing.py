import numpy as np
import pytest

from isotherm.llm import mixing, reports
from isotherm.llm.domains import fit_domain_classifier
from tests.llm.support import (
    CLASHING_NAMES,
    binary,
    documents,
    make_edge_case_rows,
    generate_random_text,
    read_rows,
    split_words,
)
from tests.support import assert_same_rows, collect_rows

ALPHABETS = {"code": "xyzqw", "news": "aeikl", "talk": "mnopu"}
WEIGHTS = {"code": 0.4, "news": 0.35, "talk": 0.25}


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, domain string").coalesce(1)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return a corpus skewed toward news, plus unlabelled documents mixing code and news."""
    domains = ["news"] * 7 + ["talk"] * 2 + ["code"]
    single_domain_rows = [
        (
            n,
            generate_random_text(n, 20 + n % 50, ALPHABETS[domains[n % 10]]),
            domains[n % 10],
        )
        for n in range(900)
    ]
    mixed_domain_rows = [
        (
            -n,
            f"{generate_random_text(n, 20, 'xyzqw')} {generate_random_text(n, n, 'aeikl')}",
            None,
        )
        for n in range(10, 30)
    ]
    return single_domain_rows + mixed_domain_rows


@pytest.fixture(scope="module")
def classifier(spark, rows):
    labels_df = make_labels_df(
        spark,
        [(doc_id, domain) for doc_id, _, domain in rows[:300]]
        + [(None, "void"), (1, None)],
    )
    return fit_domain_classifier(
        documents(spark, rows, clashing=True), labels_df, max_examples=25
    )


@pytest.fixture(scope="module")
def mixture(spark, rows, classifier):
    return mixing.fit_mixture(
        documents(spark, rows), classifier, mixing.weighted_targets(WEIGHTS, 30_000)
    )


def compute_domain_token_counts(rows, classifier) -> np.ndarray:
    token_counts = np.array([len(split_words(text)) for _, text, _ in rows])
    return (
        classifier.posteriors(binary([text for _, text, _ in rows]))
        * token_counts[:, None]
    )


def test_classifies_unseen_and_mixed_domain_documents(rows, classifier):
    posteriors = classifier.posteriors(binary([text for _, text, _ in rows[300:]]))
    assert [classifier.domains[i] for i in posteriors[:600].argmax(axis=1)] == [
        row[2] for row in rows[300:900]
    ]
    assert posteriors[600:, :2].min(axis=1).max() > 0.3


def test_expected_and_sampled_token_counts_meet_targets(spark, rows, mixture):
    plan = collect_rows(mixing.sampling_plan(documents(spark, rows), mixture))
    assert mixture.meets_targets
    assert all(0 <= rate <= 4 and abs(copies - rate) < 1 for *_, rate, copies in plan)
    for domain, weight in WEIGHTS.items():
        domain_tokens = np.array(
            [
                n_tokens * dict(posterior)[domain]
                for _, n_tokens, _, posterior, _, _ in plan
            ]
        )
        expected_tokens, sampled_tokens = domain_tokens @ np.array(
            [row[4:] for row in plan]
        )
        assert expected_tokens == pytest.approx(30_000 * weight, abs=30)
        assert sampled_tokens == pytest.approx(30_000 * weight, rel=0.15)


def test_infeasible_targets_are_flagged_and_yield_closest_mixture(
    spark, rows, classifier
):
    mixture = mixing.fit_mixture(
        documents(spark, rows), classifier, mixing.weighted_targets(WEIGHTS), max_rate=2
    )
    domain_tokens = compute_domain_token_counts(rows, classifier)
    posteriors = domain_tokens / domain_tokens.sum(axis=1, keepdims=True)
    target_tokens = domain_tokens.sum() * np.array([*WEIGHTS.values()])
    preconditioner = np.linalg.inv(domain_tokens.T @ posteriors)
    rates = np.ones(len(rows))
    for _ in range(3000):
        rates = np.clip(
            rates
            - posteriors @ preconditioner @ (rates @ domain_tokens - target_tokens),
            0,
            2,
        )
    assert not mixture.meets_targets
    assert [*mixture.expected_tokens.values()] == pytest.approx(
        rates @ domain_tokens, rel=0.01
    )


def test_upsampling_edge_case_rows_follows_plan_and_preserves_columns(
    spark, classifier
):
    docs_df = documents(spark, make_edge_case_rows(), clashing=True)
    mixture = mixing.fit_mixture(
        docs_df, classifier, mixing.temperature_scaled_targets(1.0, {}, share=2.0)
    )
    plan_df = mixing.sampling_plan(docs_df, mixture).select(
        "doc_id", "n_tokens", "copies"
    )
    assert_same_rows(
        plan_df,
        [(row[0], len(split_words(row[1])), 2) for row in make_edge_case_rows()],
    )
    assert_same_rows(
        mixing.resample(docs_df, mixture),
        [(*row, *CLASHING_NAMES) for row in make_edge_case_rows()] * 2,
    )


def test_resampling_is_noop_without_tokens_or_domains(spark, classifier):
    targets = mixing.weighted_targets(WEIGHTS)
    blank_df = documents(spark, [(1, None, None)])
    for docs_df, case_classifier in [
        (documents(spark, []), classifier),
        (blank_df, classifier),
        (blank_df, None),
    ]:
        mixture = mixing.fit_mixture(
            docs_df,
            case_classifier
            or fit_domain_classifier(docs_df, make_labels_df(spark, [])),
            targets,
        )
        assert_same_rows(mixing.resample(docs_df, mixture), docs_df)
        plan_df = mixing.sampling_plan(docs_df, mixture).select("rate", "copies")
        assert collect_rows(plan_df) == [(1.0, 1)] * docs_df.count()


def test_rejects_unknown_domains_and_negative_weights(spark, rows, classifier):
    with pytest.raises(ValueError, match="poems"):
        mixing.fit_mixture(
            documents(spark, rows[:5]),
            classifier,
            mixing.weighted_targets({"poems": 1}),
        )
    with pytest.raises(ValueError, match="negative"):
        mixing.weighted_targets({"news": 2, "talk": -1})


def test_report_preserves_corpus_size_and_upsamples_low_resource_languages(
    spark, sample_dir
):
    plan_pdf = reports.domain_mixing(spark, sample_dir).toPandas()
    assert sorted(plan_pdf.doc_id) == sorted(
        doc_id for doc_id, _ in read_rows(sample_dir)
    )
    assert plan_pdf.rate @ plan_pdf.n_tokens == pytest.approx(
        plan_pdf.n_tokens.sum(), rel=0.01
    )
    rates = plan_pdf.groupby("domain").rate.mean()
    assert rates["low quality"] < rates["en"] < 1 < rates["es"]
