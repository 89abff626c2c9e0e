from collections import Counter
from dataclasses import replace
from math import log10
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    lowercase_ascii,
    generate_text,
    read_stored_rows,
    word_ngrams,
    words_of,
    write_corpus,
)
from tests.support import row_multiset, measure_shuffle
from weirline.llm import lm_scoring
from weirline.llm.bloom import LogFrequencyFilter
from weirline.llm.corpus import read_corpus_table
from weirline.llm.lm_scoring import LanguageModel
from weirline.llm.queries import language_model_scores
from weirline.session import default_settings

TRAINING_TEXTS = [
    f"{generate_text(i, 150, vocabulary=60)} rare{i} the cat sat" for i in range(40)
] + EDGE_CASE_TEXTS


def tokens_of(text: str | None) -> list[str]:
    return [*words_of(lowercase_ascii(text)), "end of text"]


def reference_baseline_score(
    text: str | None, counts: Counter, total_tokens: int
) -> tuple[int, float]:
    denominator = total_tokens + 0.1 * (len(counts) + 1)
    tokens = tokens_of(text)
    score = sum(log10((counts[token] + 0.1) / denominator) for token in tokens)
    return sum(token in counts for token in tokens), pytest.approx(score)


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model with enough bits per entry to avoid Bloom filter false positives."""
    return LanguageModel.fit(
        create_documents_df(spark, enumerate(TRAINING_TEXTS)), bits_per_entry=2048
    )


@pytest.fixture(scope="module")
def sparse_model(spark):
    texts = ["once", "e a c", "f a b", "g d"]
    return LanguageModel.fit(
        create_documents_df(spark, enumerate(texts)), bits_per_entry=2048
    )


def test_scores_sample_corpus_and_beats_unigram_baseline(spark, data_dir, tmp_path):
    rows = sorted(
        [
            *(row[:2] for row in read_stored_rows(data_dir)),
            *enumerate(EDGE_CASE_TEXTS, -100),
        ]
    )
    held_out = {doc_id for doc_id, _ in rows if crc32(str(doc_id).encode()) % 10 == 0}
    counts = Counter(
        token
        for doc_id, text in rows
        if doc_id not in held_out
        for token in tokens_of(text)
    )
    total_tokens = counts.total()
    scores = sorted(
        language_model_scores(spark, write_corpus(tmp_path, documents=rows)).collect()
    )
    for row, (doc_id, text) in zip(scores, rows, strict=True):
        n_known, base_score = reference_baseline_score(text, counts, total_tokens)
        assert row[:6] == (
            doc_id,
            doc_id in held_out,
            len(tokens_of(text)),
            n_known,
            total_tokens,
            base_score,
        )
        assert -np.inf < row.score < 0
    assert sum(row.score - row.base_score for row in scores if row.held_out) > 0


def test_bloom_filter_never_underestimates_and_rarely_overestimates(spark):
    layout = LogFrequencyFilter(shards=5)
    rng = np.random.default_rng(0)
    keys, absent_keys = rng.integers(0, 2**64, (2, 20_000), np.uint64)
    counts = np.append(rng.zipf(1.7, len(keys) - 1), 10**13)
    partial_counts = {
        "key": np.tile(keys, 2),
        "amount": np.append(counts // 2, counts - counts // 2),
    }
    packed_df = spark.createDataFrame(
        pa.table(layout.exchange.pack(partial_counts["key"], partial_counts))
    )
    full_filter = layout.gather(layout.build(packed_df))
    expected = layout.quantised(counts)
    assert (np.abs(np.log(expected / counts)) < np.log(1.3)).all()
    assert (layout.estimate(keys, *full_filter) >= expected).all()
    assert (layout.estimate(keys, *full_filter) > expected).mean() < 0.02
    assert (layout.estimate(absent_keys, *full_filter) > 0).mean() < 0.02


def test_scores_match_reference_formula_on_exact_counts(spark, model):
    counts = Counter(
        ngram
        for text in TRAINING_TEXTS
        for width in (1, 2, 3)
        for ngram in word_ngrams(tokens_of(text), width)
    )
    quantised = Counter(
        {ngram: model.layout.quantised(count) for ngram, count in counts.items()}
    )
    discounted_totals = Counter()
    for ngram, count in quantised.items():
        discounted_totals[ngram[:-1]] += count - 1
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]

    def probability(ngram):
        if len(ngram) == 1:
            discounted = discounted_totals[()]
            backoff_mass = len(unigram_counts)
            backoff_prob = 1 / (len(unigram_counts) + 1)
        elif quantised[ngram[:-1]]:
            discounted = model.layout.quantised(discounted_totals[ngram[:-1]])
            backoff_mass = max(quantised[ngram[:-1]] - discounted, 0.2 * discounted, 1)
            backoff_prob = probability(ngram[1:])
        else:
            return probability(ngram[1:])
        return (
            max(min(quantised[ngram], discounted + 1) - 0.75, 0)
            + 0.75 * backoff_mass * backoff_prob
        ) / (discounted + backoff_mass)

    texts = [
        *EDGE_CASE_TEXTS,
        TRAINING_TEXTS[0],
        generate_text(99, 100, vocabulary=80),
        "THE cat sat",
        "sat cat the",
    ]
    scores = dict(
        model.score(create_documents_df(spark, enumerate(texts)))
        .select("identity.doc_id", "score")
        .collect()
    )
    for doc_id, tokens in enumerate(map(tokens_of, texts)):
        ngrams = (
            tuple(tokens[max(end - 3, 0) : end]) for end in range(1, len(tokens) + 1)
        )
        assert scores[doc_id] == pytest.approx(
            sum(log10(probability(ngram)) for ngram in ngrams)
        )
    assert scores[len(texts) - 2] > scores[len(texts) - 1] + 3


@pytest.mark.parametrize(
    ("once", "never"), [("once", "never"), ("a c", "a d"), ("e a c", "e a b")]
)
def test_singleton_ngram_scores_higher_than_unseen_ngram(sparse_model, once, never):
    full_filter = sparse_model.layout.gather(sparse_model.contents)
    tokens = lm_scoring._tokenize(pa.array([once, never]))
    scores = sparse_model.smoothing.log10_probabilities(
        tokens, lambda keys: sparse_model.layout.estimate(keys, *full_filter)
    )
    seen_score, unseen_score = scores[tokens.bounds[1:] - 2]
    assert seen_score > unseen_score


def test_empty_model_assigns_probability_one():
    smoothing = lm_scoring.SmoothingParams(order=3, tokens=0, types=0, kept=0)
    assert smoothing.scores(lm_scoring._tokenize(pa.array(["a b", ""])), np.zeros_like)[
        "score"
    ].tolist() == [0, 0]


@pytest.mark.parametrize(
    "context", ["", "the cat", "never seen", " ".join(words_of(TRAINING_TEXTS[0])[:2])]
)
def test_probabilities_sum_to_one_within_quantisation_error(model, context):
    next_words = {
        word for text in TRAINING_TEXTS for word in words_of(lowercase_ascii(text))
    } | {"unknown", ""}
    tokens = lm_scoring._tokenize(pa.array(f"{context} {word}" for word in next_words))
    full_filter = model.layout.gather(model.contents)
    scores = model.smoothing.log10_probabilities(
        tokens, lambda keys: model.layout.estimate(keys, *full_filter)
    )
    assert (
        10 ** scores[tokens.bounds[:-1] + len(context.split())]
    ).sum() == pytest.approx(1, rel=0.25)


def test_results_are_unchanged_without_broadcast(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, TRAINING_TEXTS[1]),
        (None, TRAINING_TEXTS[1]),
        (3, TRAINING_TEXTS[2]),
        (50, generate_text(5, 20_000)),
    ]
    docs = create_documents_df(spark, rows)
    scores = row_multiset(model.score(docs))
    assert scores.total() == len(rows)
    assert row_multiset(model.score(docs, max_broadcast_bytes=0)) == scores

    counts = Counter(token for text in TRAINING_TEXTS for token in tokens_of(text))
    baseline_df = model.unigram_baseline(docs, max_broadcast_words=5)
    actual = baseline_df.select("identity.doc_id", "n_known", "base_score").collect()
    assert len(actual) == len(set(rows))
    assert all(
        (doc_id, *reference_baseline_score(text, counts, counts.total())) in actual
        for doc_id, text in rows
    )


def test_sharded_scoring_handles_duplicates_across_small_batches(spark, model):
    duplicate_row = (None, " ".join(TRAINING_TEXTS[:40]))
    unseen_row = (1, "nothing here was ever seen")
    expected = dict(
        model.score(create_documents_df(spark, [duplicate_row, unseen_row]))
        .select("identity.doc_id", "score")
        .collect()
    )
    with default_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        scores = model.score(
            create_documents_df(spark, [duplicate_row] * 30 + [unseen_row]),
            max_broadcast_bytes=0,
        )
    assert row_multiset(scores, "identity.doc_id", "score") == row_multiset(
        [(None, expected[None])] * 30 + [(1, expected[1])]
    )


def test_sharded_scoring_handles_empty_input_and_empty_filter(spark, model):
    assert (
        model.score(create_documents_df(spark, []), max_broadcast_bytes=0).collect()
        == []
    )
    empty_model = replace(model, contents=model.contents.limit(0))
    docs = create_documents_df(spark, enumerate(EDGE_CASE_TEXTS))
    assert row_multiset(
        empty_model.score(docs, max_broadcast_bytes=-1)
    ) == row_multiset(empty_model.score(docs))


def test_sharded_scoring_matches_broadcast_on_sample_corpus(spark, data_dir):
    docs = read_corpus_table(spark, data_dir)
    fitted_model = LanguageModel.fit(docs.filter("doc_id % 2 = 0"))
    assert row_multiset(
        fitted_model.score(docs, max_broadcast_bytes=0)
    ) == row_multiset(fitted_model.score(docs))


@pytest.mark.parametrize("share", [0.1, 0.5, 0.99])
def test_scores_are_unchanged_with_partial_broadcast(spark, model, share):
    docs = create_documents_df(
        spark, enumerate([*TRAINING_TEXTS, generate_text(99, 500, vocabulary=80)])
    )
    filter_size = model.contents.groupBy().sum("size").first()[0]
    tables_before = spark.catalog.listTables()
    assert row_multiset(
        model.score(docs, max_broadcast_bytes=int(share * filter_size))
    ) == row_multiset(model.score(docs))
    assert spark.catalog.listTables() == tables_before


def test_handles_multiple_shards_per_bucket_and_quantisation_levels_over_one_byte(
    spark, monkeypatch
):
    monkeypatch.setattr(
        lm_scoring, "_MIN_SHARDS", 25 * spark.sparkContext.defaultParallelism + 1
    )
    docs = create_documents_df(spark, enumerate([*TRAINING_TEXTS[:3], "la " * 2000]))
    fitted_model = LanguageModel.fit(docs, order=2, base=1.01)
    with default_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        assert row_multiset(
            fitted_model.score(docs, max_broadcast_bytes=0)
        ) == row_multiset(fitted_model.score(docs))


def test_shuffles_shards_at_most_once_and_never_shuffles_text(
    spark, model, monkeypatch
):
    monkeypatch.setattr("weirline.llm.corpus.spread", lambda df: df)
    # Each synthetic text is one long word of random hex digits, so compression cannot hide it in a shuffle.
    docs = create_documents_df(
        spark,
        enumerate(
            np.random.default_rng(seed).bytes(200_000).hex() for seed in range(8)
        ),
    )
    single_shuffle_bytes = measure_shuffle(
        spark, lambda: model.contents.repartition(4).collect()
    ).bytes
    assert (
        measure_shuffle(spark, lambda: model.score(docs, max_broadcast_bytes=0)).bytes
        < 1.2 * single_shuffle_bytes
    )
