import math
import random

import numpy as np
import pytest

from isotherm.llm import pseudo_likelihood, reports
from isotherm.llm.pseudo_likelihood import (
    TrainingConfig,
    fit_masked_model,
    score_pseudo_likelihood,
)
from isotherm.llm.tasks import sum_over_tasks
from isotherm.llm.vocabulary import BOUNDARY_TOKEN
from isotherm.llm.window_network import WindowNetwork
from isotherm.llm.words import Words
from tests.llm.support import (
    binary,
    generate_markov_text,
    documents,
    make_edge_case_rows,
    read_rows,
    split_words,
)
from tests.support import assert_same_rows, collect_rows

SMALL_TRAINING_CONFIG = TrainingConfig(vocabulary_size=128, hidden=16)


@pytest.fixture(scope="module")
def network() -> WindowNetwork:
    base_network = WindowNetwork(tokens=9, reach=2, hidden=4)
    return base_network.with_parameters(
        np.random.default_rng(0).normal(0, 0.5, len(base_network.parameters))
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_masked_model(
        documents(spark, [(n, generate_markov_text(n, 500)) for n in range(300)]),
        SMALL_TRAINING_CONFIG,
    )


def test_probabilities_sum_to_one_and_depend_on_bidirectional_context_window(network):
    def predict_probability(*sequence: int) -> float:
        return math.exp(network.log_probabilities(np.array(sequence), np.array([3]))[0])

    assert sum(
        predict_probability(0, 1, 2, token, 4, 5, 6) for token in range(9)
    ) == pytest.approx(1, rel=1e-5)
    perturbed = [
        predict_probability(*[8 if i == position else i for i in range(7)])
        for position in (0, 1, 2, 4, 5, 6)
    ]
    assert [value != predict_probability(*range(7)) for value in perturbed] == [
        False,
        True,
        True,
        True,
        True,
        False,
    ]


def test_gradients_match_finite_differences(network):
    sequence = np.random.default_rng(1).integers(9, size=16)
    positions = np.arange(2, 14)
    analytic_gradients = network.with_parameters(0)
    for name, (rows, values) in network.gradients(sequence, positions).items():
        analytic_gradients.weights[name][rows] = values

    def compute_loss(delta: np.ndarray) -> float:
        perturbed_network = network.with_parameters(network.parameters + delta)
        return -perturbed_network.log_probabilities(sequence, positions).sum()

    numerical_gradients = [
        (compute_loss(step) - compute_loss(-step)) / 0.02
        for step in 0.01 * np.eye(len(network.parameters))
    ]
    assert analytic_gradients.parameters == pytest.approx(numerical_gradients, abs=2e-3)


def test_held_out_text_has_much_lower_perplexity_than_shuffled_text(spark, model):
    words = generate_markov_text(1000, 300).split()
    rows = [
        (1, " ".join(words)),
        (2, " ".join(random.Random(0).sample(words, len(words)))),
    ]
    original, shuffled = sorted(
        collect_rows(score_pseudo_likelihood(documents(spark, rows), model))
    )
    # Perplexity given only the previous word is 2.8; beating it requires right context too.
    assert original[3] < 2.5 and shuffled[3] > 40


@pytest.mark.parametrize("texts", [3, 1600])
def test_trains_on_each_word_once_regardless_of_corpus_size(spark, monkeypatch, texts):
    example_counts = []

    def spy_sum_over_tasks(*args):
        total = sum_over_tasks(*args)
        example_counts.append(total[0])
        return total

    monkeypatch.setattr(pseudo_likelihood, "sum_over_tasks", spy_sum_over_tasks)
    fit_masked_model(
        documents(spark, [(n, generate_markov_text(n, 1000)) for n in range(texts)]),
        SMALL_TRAINING_CONFIG,
    )
    assert sum(example_counts) == 1000 * texts


def test_score_is_sum_of_masked_token_log_probabilities(spark, model):
    texts = ["w1 w8 w17 unseen w2", "w3"]
    expected = []
    for text in texts:
        tokens = model.vocabulary.tokens(Words(binary([text]))).tolist()
        padded = np.array([BOUNDARY_TOKEN] * 2 + tokens + [BOUNDARY_TOKEN] * 2)
        log_probabilities = [
            model.network.log_probabilities(padded, np.array([i + 2]))[0]
            for i in range(len(tokens))
        ]
        expected.append((len(tokens), float(sum(log_probabilities))))
    scores_df = score_pseudo_likelihood(
        documents(spark, [(1, text) for text in texts]), model
    )
    assert_same_rows(
        scores_df.select("n_tokens", "pseudo_log_likelihood"), expected, tolerance=1e-3
    )


@pytest.mark.parametrize(
    "options", [{}, {"broadcast_words": 10}], ids=["broadcast", "joined"]
)
def test_oov_words_split_word_shape_probability_by_frequency(spark, options):
    in_vocabulary_text = " ".join(
        f"w{n}"
        for n in range(SMALL_TRAINING_CONFIG.vocabulary_size - BOUNDARY_TOKEN - 1)
    )
    rows = [(n, in_vocabulary_text) for n in range(20)]
    rows.append((20, "often " * 9 + "twice twice once"))
    model = fit_masked_model(documents(spark, rows), SMALL_TRAINING_CONFIG, **options)
    # The last word is synthetic gibberish that does not appear in the training data.
    docs_df = documents(spark, list(enumerate(["often", "twice", "once", "qzxkv"])))
    probabilities = np.exp(
        [
            row[2]
            for row in sorted(collect_rows(score_pseudo_likelihood(docs_df, model)))
        ]
    )
    padded = np.array(
        [BOUNDARY_TOKEN, BOUNDARY_TOKEN, 0, BOUNDARY_TOKEN, BOUNDARY_TOKEN]
    )
    shape_probability = math.exp(
        model.network.log_probabilities(padded, np.array([2]))[0]
    )
    assert probabilities / shape_probability == pytest.approx(
        np.array([9, 2, 1, 1]) / 12, rel=1e-4
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_fits_and_scores_edge_case_inputs(spark, rows):
    docs_df = documents(spark, rows, clashing=True)
    scores = collect_rows(
        score_pseudo_likelihood(
            docs_df, fit_masked_model(docs_df, SMALL_TRAINING_CONFIG)
        )
    )
    assert_same_rows(
        [row[:2] for row in scores],
        [(row[0], len(split_words(row[1]))) for row in rows],
    )
    for _, n_tokens, log_likelihood, perplexity in scores:
        assert (
            1 <= perplexity < math.inf
            if n_tokens
            else (log_likelihood, perplexity) == (0, None)
        )


def test_report_scores_every_word(spark, sample_dir):
    report_df = reports.masked_lm_scores(spark, sample_dir).filter(
        "pseudo_log_likelihood < 0"
    )
    expected = [
        (doc_id, len(split_words(text))) for doc_id, text in read_rows(sample_dir)
    ]
    assert_same_rows(report_df.select("doc_id", "n_tokens"), expected)
