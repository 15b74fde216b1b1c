"""Quality filtering for documents that are too short, repetitive, or outliers for their language.

Gibberish has higher perplexity than prose, while tables and boilerplate have lower perplexity.
Each language therefore gets an accepted perplexity band with a lower and an upper bound.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    expr,
    floor,
    greatest,
    lit,
    sqrt,
    struct,
    when,
)

from isotherm.llm.arrays import GOLDEN_GAMMA, offsets_to_segment_ids, reduce_segments
from isotherm.llm.joins import salted_left_join
from isotherm.llm.kneser_ney import UNITS_PER_NAT
from isotherm.llm.ngram_model import (
    ESTIMATE_SCHEMA,
    ORDER,
    CommonNgrams,
    ShardLayout,
    fit_ngram_model,
)
from isotherm.llm.own_surprise import compute_in_sample_surprisals
from isotherm.llm.tasks import map_blocks, sha256, utf8
from isotherm.llm.vocabulary import (
    BOUNDARY_TOKEN,
    NUM_SHAPES,
    Vocabulary,
    choose_vocabulary,
    count_words,
)
from isotherm.llm.words import Words
from isotherm.sources.scratch import (
    MaterializationScope,
    materialize,
    short_lived_shuffles,
)

# Vocabulary size of the pattern model, which keeps the most frequent words and maps the rest to shapes.
PATTERN_TOKENS = 2048

# Characters counted as symbols, and the word n-gram length used to detect repetition.
SYMBOL_CHARS = b"#*$%&|<>"
REPEAT_WORDS = 5

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Resolution of the log-perplexity histogram used to estimate quartiles.
_BINS_PER_NAT = 256
_NOT_WORD_CHARACTERS = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for ``score_quality``.

    In log perplexity, a language's band extends beyond its quartiles by ``fence`` times the
    interquartile range (IQR), with the IQR floored at ``min_spread``. The band is widened for texts
    with fewer than ``steady_words`` words, whose means are noisier. A language with fewer than
    ``min_documents`` documents passing the base rules falls back to the corpus-wide band.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    fence: float = 3.0
    min_spread: float = 0.05
    steady_words: int = 100
    min_documents: int = 20


def score_quality(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    order: int = ORDER,
    layout: ShardLayout = ShardLayout(),
) -> DataFrame:
    """Score each document using the base rules and two Kneser-Ney models fitted on the corpus.

    The word model assigns a token to every word that occurs more than once. Singletons are
    predicted by their word shape and split that shape's probability. The pattern model uses a small
    vocabulary to detect structural anomalies that the surprisal of rare words would otherwise mask.

    Each output row contains ``doc_id``, ``lang`` and:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``;
    - ``n_dup_lines``, the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``, the number of words covered by 5-grams repeated within the text;
    - ``base_failed``, true if the text has too few words or too much repetition;
    - ``perplexity``, with its band from ``min_perplexity`` to ``max_perplexity``;
    - ``pattern_perplexity``, with ``min_pattern_perplexity`` and ``max_pattern_perplexity``;
    - ``kept``, true if the text passes the base rules and lies within both bands (inclusive).

    Null or empty texts have counts of 0 and fail the base rules. A null ``lang`` is treated as its
    own language. Duplicate rows are each counted, and identical texts in the same language get the
    same result. If no row passes the base rules, the bands are null. Other columns are ignored.

    Heavily duplicated texts are easy to predict and may fall below the band like other
    boilerplate. Deduplicate first to keep one copy.
    """
    spark = documents.sparkSession
    texts = documents.select(utf8().alias("text"))
    with short_lived_shuffles(spark), MaterializationScope(spark) as scope:
        word_counts = scope.store(count_words(documents))
        n_texts = texts.count()
        vocabularies = choose_vocabulary(word_counts), choose_vocabulary(
            word_counts, PATTERN_TOKENS
        )
    vocab_broadcasts = [spark.sparkContext.broadcast(vocab) for vocab in vocabularies]
    word_freqs, pattern_freqs = (
        _pivot_frequencies(vocab, n_texts) for vocab in vocabularies
    )
    spelling_surprisals = _spelling_surprisals(vocabularies[0])
    word_surprisals = compute_in_sample_surprisals(
        texts,
        _make_tokenizer(vocab_broadcasts[0]),
        word_freqs,
        order,
        layout,
        spelling_surprisals,
    )
    with short_lived_shuffles(spark):
        tokenize = _make_tokenizer(vocab_broadcasts[1])
        vocab_size = len(pattern_freqs)
        pattern_model = fit_ngram_model(
            texts, tokenize, vocab_size, order, layout, pattern_freqs
        )
        metrics_col = _compute_text_metrics(
            vocab_broadcasts[1], pattern_model.common
        ).alias("text")
        metrics = documents.select(
            "doc_id", "lang", sha256(utf8()).alias("digest"), metrics_col
        )
        scored = pattern_model.settle(
            metrics.select("doc_id", "lang", "digest", "text.*")
        )
        scored = scored.withColumnRenamed("surprise", "pattern")
        scored = salted_left_join(scored, word_surprisals, ["digest"], col("doc_id"))
        mean_surprisal = col("steps") / (col("n_words") + 1) / UNITS_PER_NAT
        scored = materialize(
            scored.withColumn("surprise", mean_surprisal).drop("digest")
        )
    too_short = col("n_words") < rules.min_words
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    scored = scored.withColumn("base_failed", too_short | too_repetitive)
    scored = _with_perplexity_band(scored, rules, "perplexity")
    scored = scored.withColumnRenamed("pattern", "surprise")
    return _with_perplexity_band(scored, rules, "pattern_perplexity").select(
        "doc_id",
        *STATISTICS,
        "base_failed",
        expr("NOT base_failed AND usual_perplexity AND usual_pattern_perplexity").alias(
            "kept"
        ),
        "lang",
        "perplexity",
        "min_perplexity",
        "max_perplexity",
        "pattern_perplexity",
        "min_pattern_perplexity",
        "max_pattern_perplexity",
    )


def _make_tokenizer(
    vocabulary: Broadcast,
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    return lambda block: vocabulary.value.tokenize(block)


def _pivot_frequencies(vocabulary: Vocabulary, n_texts: int) -> np.ndarray:
    """Return how often each token precedes another: once per word occurrence or start of text."""
    frequencies = vocabulary.counts.copy()
    frequencies[BOUNDARY_TOKEN] = n_texts
    return frequencies


def _with_perplexity_band(
    scored: DataFrame, rules: QualityRules, output_col: str
) -> DataFrame:
    """Replace ``surprise`` with a perplexity in ``output_col``, its bounds and an in-band flag."""
    q1 = col("lower_quartile")
    q3 = col("upper_quartile")
    noise_factor = sqrt(greatest(lit(1), rules.steady_words / (col("n_words") + 1)))
    margin = rules.fence * greatest(q3 - q1, lit(rules.min_spread)) * noise_factor
    in_band = col("surprise").between(q1 - margin, q3 + margin)
    band_columns = {
        output_col: exp("surprise"),
        f"min_{output_col}": exp(q1 - margin),
        f"max_{output_col}": exp(q3 + margin),
        f"usual_{output_col}": in_band,
    }
    scored = _with_quartiles(scored, rules.min_documents).withColumns(band_columns)
    return scored.drop(
        "surprise", "language", "documents", "lower_quartile", "upper_quartile"
    )


def _with_quartiles(scored: DataFrame, min_documents: int) -> DataFrame:
    """Add per-language log-perplexity quartiles, using corpus-wide values for rare languages."""
    scored = scored.withColumn("language", struct("lang"))
    bin_index = floor(col("surprise") * _BINS_PER_NAT).alias("bin")
    histogram = materialize(
        scored.filter("NOT base_failed").groupBy("language", bin_index).count()
    )
    pooled = histogram.groupBy(lit("all").alias("language"), "bin").agg(
        F.sum("count").alias("count")
    )
    pooled = _quartiles(pooled).first()
    language_quartiles = _quartiles(histogram).filter(col("documents") >= min_documents)
    scored = salted_left_join(
        scored, language_quartiles, ["language"], struct("doc_id", "surprise")
    )
    return scored.withColumns(
        {
            name: coalesce(name, lit(pooled and pooled[name]))
            for name in ("lower_quartile", "upper_quartile")
        }
    )


def _quartiles(histogram: DataFrame) -> DataFrame:
    window = Window.partitionBy("language")
    cdf = F.sum("count").over(window.orderBy("bin")) / F.sum("count").over(window)

    def quantile(probability: float) -> Column:
        return (
            F.min(when(col("share") >= probability, col("bin"))) + 0.5
        ) / _BINS_PER_NAT

    return (
        histogram.withColumn("share", cdf)
        .groupBy("language")
        .agg(
            F.sum("count").alias("documents"),
            quantile(0.25).alias("lower_quartile"),
            quantile(0.75).alias("upper_quartile"),
        )
    )


def _compute_text_metrics(
    pattern_vocab: Broadcast, common_ngrams: CommonNgrams
) -> Column:
    """Return a struct column with each text's ``STATISTICS`` and pattern model ``estimate``."""

    def compute_block_metrics(block: pa.Array) -> pa.Array:
        words = Words(block)
        counts = np.array(
            [_character_counts(text) for text in block.to_pylist()], np.int64
        )
        estimate = common_ngrams.estimate(
            pattern_vocab.value.tokens(words), words.bounds
        )
        columns = [words.counts(), *counts.T, _count_repeated_words(words), estimate]
        return pa.StructArray.from_arrays(columns, [*STATISTICS, "estimate"])

    fields = "".join(f"{name} bigint, " for name in STATISTICS)
    return map_blocks(
        compute_block_metrics, utf8(), f"{fields}estimate {ESTIMATE_SCHEMA}"
    )


def _spelling_surprisals(vocabulary: Vocabulary) -> np.ndarray:
    """Return, for each word shape, the quantized surprisal of a specific word given that shape."""
    surprisals = np.rint(
        np.log(np.maximum(vocabulary.spellings[:NUM_SHAPES], 1)) * UNITS_PER_NAT
    )
    return surprisals.astype(np.int64)


def _character_counts(text: bytes) -> tuple[int, int, int]:
    """Count the code points in words, the symbols and the duplicate lines in a text."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(text.translate(None, _NOT_WORD_CHARACTERS)),
        len(text) - len(text.translate(None, SYMBOL_CHARS)),
        len(lines) - len(set(lines)),
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    starts, hashes = words.windows(REPEAT_WORDS)
    hashes += (
        offsets_to_segment_ids(words.bounds)[starts].view(np.uint64) * GOLDEN_GAMMA
    )
    order = np.argsort(hashes)
    duplicates = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
    covered = words.covered_by(
        starts[order[np.append(duplicates, duplicates + 1)]], REPEAT_WORDS
    )
    return reduce_segments(np.add, covered, words.bounds, np.int64(0))
