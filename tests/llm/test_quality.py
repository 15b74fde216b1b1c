import random
from collections import Counter
from hashlib import sha256
from pathlib import Path
from statistics import mean

import numpy as np
import pytest

from isotherm.llm import parcels, reports
from isotherm.llm.arrays import flat_bytes
from isotherm.llm.kneser_ney import FALLBACK_DISCOUNTS, UNITS_PER_NAT, discounts
from isotherm.llm.ngram_model import ESTIMATE_SCHEMA, ShardLayout, fit_ngram_model
from isotherm.llm.own_surprise import compute_in_sample_surprisals
from isotherm.llm.quality import PATTERN_TOKENS, STATISTICS, score_quality
from isotherm.llm.tasks import map_blocks
from isotherm.llm.vocabulary import BOUNDARY_TOKEN, build_vocabulary
from isotherm.llm.words import Words
from isotherm.shipping import ARROW_BATCH_BYTES_SETTING
from tests.llm.support import (
    binary,
    generate_markov_text,
    documents,
    make_edge_case_rows,
    read_rows,
    split_words,
)
from tests.support import assert_same_rows, collect_rows

TOKENS = 128


def reference_statistics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    counts = (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
    )
    return *counts, len(words) < 10 or 100 * n_repeated_words > 20 * len(words)


def trigrams(sequence: list[int]) -> list[tuple]:
    padded = [BOUNDARY_TOKEN, BOUNDARY_TOKEN, *sequence, BOUNDARY_TOKEN]
    return [tuple(padded[i : i + 3]) for i in range(len(sequence) + 1)]


def reference_probability(ngram: tuple, counts: Counter) -> float:
    continuation_counts = Counter(other[1:] for other in counts)
    lower_order_probability = (
        reference_probability(ngram[1:], continuation_counts)
        if ngram[1:]
        else 1 / TOKENS
    )
    discount_by_count = [0, *discounts(Counter(counts.values()))]
    context_counts = [
        count for other, count in counts.items() if other[:-1] == ngram[:-1]
    ]
    if not context_counts:
        return lower_order_probability
    backoff_mass = sum(discount_by_count[min(count, 3)] for count in context_counts)
    return (
        counts[ngram]
        - discount_by_count[min(counts[ngram], 3)]
        + backoff_mass * lower_order_probability
    ) / sum(context_counts)


@pytest.fixture(scope="module")
def sequences() -> list[list[int]]:
    rng = random.Random(0)
    return [
        rng.choices(range(30), [1 / rank**1.5 for rank in range(1, 31)], k=length)
        for length in range(60)
    ]


def fit_model(spark, sequences, **options):
    """Fit an n-gram model on the sequences, encoding each token as one byte."""
    texts_df = spark.createDataFrame(
        [(bytes(sequence),) for sequence in sequences], "text binary"
    )
    return fit_ngram_model(texts_df.coalesce(3), flat_bytes, TOKENS, **options)


def surprises(spark, model, sequences) -> list[float]:
    texts_df = spark.createDataFrame(
        list(enumerate(map(bytes, sequences))), "n int, text binary"
    )
    common_ngrams = model.common
    estimate = map_blocks(
        lambda block: common_ngrams.estimate(*flat_bytes(block)),
        texts_df.text,
        ESTIMATE_SCHEMA,
    )
    scores_df = model.settle(
        texts_df.coalesce(3).select("n", estimate.alias("estimate"))
    )
    return [surprisal for _, surprisal in sorted(collect_rows(scores_df))]


def test_discounts_are_derived_from_counts_of_counts():
    assert discounts({1: 100, 2: 50, 3: 20, 4: 10}) == pytest.approx((0.5, 1.4, 2.0))
    assert (
        discounts({1: 5}) == discounts({1: 9, 2: 1, 3: 50, 4: 1}) == FALLBACK_DISCOUNTS
    )


def test_perplexities_match_reference_kneser_ney(spark, sequences):
    counts = Counter(ngram for sequence in sequences for ngram in trigrams(sequence))
    texts = [sequences[20], [], [99, 0, 0, 29, 28, 100]]
    expected = [
        -mean(
            np.log(
                [reference_probability(trigram, counts) for trigram in trigrams(text)]
            )
        )
        for text in texts
    ]
    assert surprises(spark, fit_model(spark, sequences), texts) == pytest.approx(
        expected
    )


@pytest.mark.parametrize(
    "order, layout", [(3, ShardLayout(50, 40, 100)), (4, ShardLayout(0, 1, 50))]
)
def test_scores_are_independent_of_shard_layout(spark, sequences, order, layout):
    sharded_model = fit_model(spark, sequences, order=order, layout=layout)
    replica_counts = np.diff(sharded_model.sharding.copies)
    assert len(replica_counts) > 3 and replica_counts.max() > 1
    baseline_model = fit_model(spark, sequences, order=order)
    assert surprises(spark, sharded_model, sequences) == surprises(
        spark, baseline_model, sequences
    )


def test_broadcast_respects_size_limit_and_probabilities_sum_to_one(spark, sequences):
    model = fit_model(spark, sequences, layout=ShardLayout(broadcast_ngrams=50))
    assert 0 < len(model.common.surprises.value) <= 50
    shard = model.shards.toArrow()
    tokens = np.arange(TOKENS)
    for first, second in [
        (0, 0),
        (1, 0),
        (BOUNDARY_TOKEN, BOUNDARY_TOKEN),
        (99, 1),
        (0, 99),
    ]:
        request = parcels.pack((first * TOKENS + second) * TOKENS + tokens, tokens)
        response = model.sharding.answer(shard, parcels.build_messages(0, {0: request}))
        _, surprisal_units = parcels.unpack(parcels.payloads_by_sender(response)[0], 2)
        assert np.exp(-surprisal_units / UNITS_PER_NAT).sum() == pytest.approx(1)


def test_rare_words_are_counted_by_word_shape(spark):
    vocabulary = build_vocabulary(
        documents(spark, [(1, "a a a b b c d"), (2, "a X9")]), BOUNDARY_TOKEN + 3
    )
    tokens = vocabulary.tokens(Words(binary(["a b c unseen Y1"])))
    assert vocabulary.counts[tokens].tolist() == [4, 2, 2, 2, 1]
    assert vocabulary.spellings[tokens].tolist() == [1, 1, 2, 2, 1]


def test_large_vocabulary_assigns_unique_token_to_every_repeated_word(spark):
    text = " ".join(f"w{n}" for n in range(70_000))
    vocabulary = build_vocabulary(documents(spark, [(1, text), (2, f"{text} once")]))
    tokens = vocabulary.tokens(Words(binary([text])))
    assert len(set(tokens)) == 70_000 and tokens.min() > BOUNDARY_TOKEN


def test_ngrams_wider_than_int64_match_reference_kneser_ney(
    spark, sequences, monkeypatch
):
    monkeypatch.setitem(globals(), "TOKENS", 2**21 + 1)
    counts = Counter(ngram for sequence in sequences for ngram in trigrams(sequence))
    texts = [sequences[20], [], [99, 0, 0, 29, 28, 100]]
    expected = [
        -mean(
            np.log(
                [reference_probability(trigram, counts) for trigram in trigrams(text)]
            )
        )
        for text in texts
    ]
    model = fit_model(spark, sequences, layout=ShardLayout(50, 400, 500))
    assert surprises(spark, model, texts) == pytest.approx(expected)


def test_rejects_document_with_rare_words_replaced_by_gibberish(spark):
    rows = [(n, generate_markov_text(n, 200, states=5000), "en") for n in range(600)]
    # The synthetic gibberish has the same word shape as the rest of the corpus.
    corrupted_words = [
        f"x{n}" if n % 3 else word for n, word in enumerate(rows[0][1].split())
    ]
    rows.append((-1, " ".join(corrupted_words), "en"))
    scores_pdf = score_quality(documents(spark, rows)).toPandas().set_index("doc_id")
    assert scores_pdf.kept[0] and not scores_pdf.base_failed[-1]
    assert (
        scores_pdf.perplexity[-1] > scores_pdf.max_perplexity[-1]
        and not scores_pdf.kept[-1]
    )


def test_applies_min_and_max_perplexity_thresholds_per_language(spark):
    def generate_uniform_text(seed: int, prefix: str) -> str:
        return " ".join(
            f"{prefix}{n}" for n in random.Random(seed).choices(range(400), k=120)
        )

    rows = [
        (n, generate_markov_text(n, 120, states=400), "orderly") for n in range(200)
    ]
    rows += [(n, generate_uniform_text(n, "v"), "free") for n in range(200, 300)]
    rows += [
        (-1, generate_uniform_text(1, "w"), "orderly"),
        (-2, generate_markov_text(999, 120, states=400), "free"),
    ]
    scores_pdf = (
        score_quality(documents(spark, rows), order=2).toPandas().set_index("doc_id")
    )
    assert not scores_pdf.base_failed[[-1, -2]].any()
    assert set(scores_pdf.index[~scores_pdf.kept & ~scores_pdf.base_failed]) == {-1, -2}
    assert scores_pdf.perplexity[-1] > scores_pdf.max_perplexity[-1]
    assert scores_pdf.perplexity[-2] < scores_pdf.min_perplexity[-2]


def test_computes_statistics_and_filter_flags_for_edge_case_rows(spark):
    rows = make_edge_case_rows() + [
        (0, "a|b\n\n \n \na|b\na|b \n<#>\na|b"),
        (0, "1 2 3 4 5 x 1 2 3 4 5"),
    ]
    scores = collect_rows(score_quality(documents(spark, rows, clashing=True)))
    assert_same_rows(
        [row[:7] for row in scores],
        [(row[0], *reference_statistics(row[1])) for row in rows],
    )
    assert {(row[6], row[7]) for row in scores} <= {
        (True, False),
        (False, True),
        (False, False),
    }


@pytest.mark.parametrize("rows", [[], [(1, None, None)]], ids=["empty", "blank"])
def test_no_perplexity_thresholds_without_valid_documents(spark, rows):
    scores_df = score_quality(documents(spark, rows)).select("kept", "min_perplexity")
    assert collect_rows(scores_df) == [(False, None)] * len(rows)


def test_report_keeps_high_quality_and_rejects_low_quality_documents(spark, data_root):
    corpus_dir = str(data_root / "sf0.01")
    report = collect_rows(
        reports.perplexity_quality(spark, corpus_dir).select(
            "doc_id", *STATISTICS, "base_failed", "kept"
        )
    )
    expected = [
        (doc_id, *reference_statistics(text)) for doc_id, text in read_rows(corpus_dir)
    ]
    assert_same_rows([row[:7] for row in report], expected)
    quality_labels = dict(read_rows(corpus_dir, "labels", ["doc_id", "quality"]))
    assert (
        mean(row[7] for row in report if quality_labels.get(row[0]) == 1 and not row[6])
        > 0.97
    )
    assert mean(row[7] for row in report if quality_labels.get(row[0]) == 0) < 0.5
    assert (
        mean(row[7] for row in report if quality_labels.get(row[0]) == 0 and not row[6])
        < 0.5
    )


@pytest.mark.parametrize(
    "order, size, layout",
    [
        (3, TOKENS, ShardLayout()),
        (2, TOKENS, ShardLayout(shard_ngrams=40, waves=1)),
        (4, 2**21 + 1, ShardLayout(shard_ngrams=40, waves=3)),
    ],
)
def test_in_sample_surprisals_match_stored_model(
    spark, sequences, monkeypatch, order, size, layout
):
    monkeypatch.setitem(globals(), "TOKENS", size)
    corpus = [bytes(sequence) for sequence in sequences + sequences[:9]]
    texts_df = spark.createDataFrame(
        [(text,) for text in corpus], "text binary"
    ).coalesce(3)
    token_counts = np.bincount(list(b"".join(corpus)), minlength=size)
    scores = collect_rows(
        compute_in_sample_surprisals(texts_df, flat_bytes, token_counts, order, layout)
    )
    surprisal_by_digest = {bytes(digest): total for digest, total in scores}
    assert len(scores) == len(set(corpus))
    actual = [
        surprisal_by_digest[sha256(text).digest()] / (len(text) + 1) / UNITS_PER_NAT
        for text in corpus
    ]
    assert actual == surprises(spark, fit_model(spark, corpus, order=order), corpus)


def test_word_ngrams_are_not_persisted_and_leave_no_shuffle_files(spark, monkeypatch):
    def list_shuffle_files() -> set[Path]:
        local_dirs = (
            spark.sparkContext._jsc.sc()
            .env()
            .blockManager()
            .diskBlockManager()
            .localDirs()
        )
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir.getPath()).rglob("*.data")
        }

    def spy_fit_ngram_model(texts_df, tokenize, vocabulary_size, *args):
        fit_calls.append((vocabulary_size, list_shuffle_files() - initial_files))
        return fit_ngram_model(texts_df, tokenize, vocabulary_size, *args)

    fit_calls = []
    initial_files = list_shuffle_files()
    initial_conf_keys = set(spark.conf.getAll)
    monkeypatch.setattr("isotherm.llm.quality.fit_ngram_model", spy_fit_ngram_model)
    score_quality(
        documents(
            spark, [(n, generate_markov_text(n, 200, states=5000)) for n in range(200)]
        )
    )
    assert fit_calls == [(PATTERN_TOKENS, set())]
    assert set(spark.conf.getAll) - initial_conf_keys <= {ARROW_BATCH_BYTES_SETTING[0]}
