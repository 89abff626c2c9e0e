from statistics import mean
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_stored_rows,
    write_corpus,
)
from tests.support import row_multiset, create_df
from weirline.llm import language_id, quality_classifier
from weirline.llm.language_id import LanguageIdentifier
from weirline.llm.quality_classifier import QualityClassifier
from weirline.llm.queries import language_predictions, quality_scores
from weirline.llm.subwords import sample_labelled_texts


def is_held_out(doc_id: int) -> bool:
    return crc32(str(doc_id).encode()) % 4 == 2


@pytest.mark.parametrize(
    "features", [quality_classifier.FEATURES, language_id.FEATURES]
)
def test_scoring_and_training_use_same_features(features):
    texts = pa.array(
        [*(text or "" for text in EDGE_CASE_TEXTS), generate_text(0, 300), ""]
    )
    weights = np.random.default_rng(0).normal(size=(3, features.buckets))
    expected = [
        weights[:, buckets] @ frequencies
        for buckets, frequencies in features.bags(texts)
    ]
    np.testing.assert_allclose(features.average(texts, weights), expected, atol=1e-6)
    assert not features.average(pa.array(["", " "]), weights).any()


def test_sampling_respects_limits_and_includes_minority_class(spark):
    rows = [(doc_id, f"{doc_id:010}") for doc_id in range(200)]
    docs = create_documents_df(spark, [*rows, (200, "too long" * 50), (201, None)])
    labels_df = create_df(
        spark,
        [(doc_id, int(doc_id > 196)) for doc_id in range(202)],
        "doc_id BIGINT, label INT",
    )
    texts, labels = sample_labelled_texts(
        docs, labels_df, max_examples=40, max_bytes=305, balanced=True
    )
    assert (len(texts), sum(labels)) == (30, 3)
    assert [int(int(text) > 196) for text in texts.to_pylist()] == labels
    assert (
        len(sample_labelled_texts(docs, labels_df, max_examples=7, max_bytes=305)[0])
        == 7
    )


def test_predicts_held_out_quality_without_label_leakage(spark, data_dir, tmp_path):
    labels = {
        doc_id: label for doc_id, label, _ in read_stored_rows(data_dir, "labels")
    }
    flipped = [
        (doc_id, 1 - label if is_held_out(doc_id) else label)
        for doc_id, label in labels.items()
    ]
    scores = quality_scores(spark, data_dir).collect()
    rescored_df = quality_scores(
        spark,
        write_corpus(
            tmp_path, documents=read_stored_rows(data_dir)[::-1], labels=flipped
        ),
    )
    assert row_multiset(rescored_df) == row_multiset(scores)
    assert all(
        row.held_out == is_held_out(row.doc_id) and row.predicted == (row.score >= 0.7)
        for row in scores
    )
    for label in (0, 1):
        assert (
            mean(
                row.predicted == label
                for row in scores
                if row.held_out and labels.get(row.doc_id) == label
            )
            > 0.9
        )


def test_every_edge_case_row_gets_a_quality_score(spark):
    clean_rows = [(doc_id, generate_text(doc_id, 40)) for doc_id in range(10)]
    noisy_rows = [
        (doc_id, generate_text(doc_id, 40).replace(" ", "### "))
        for doc_id in range(10, 20)
    ]
    labels = [(doc_id, int(doc_id < 10)) for doc_id in range(20)] + [
        (None, 1),
        (3, None),
        (4, 7),
    ]
    model = QualityClassifier.fit(
        create_documents_df(spark, clean_rows + noisy_rows),
        create_df(spark, labels, "doc_id BIGINT, label INT"),
    )
    noisy_tail_text = (
        f"{generate_text(50, 2000)} {generate_text(51, 400_000).replace(' ', '### ')}"
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(52, 40)),
        (None, generate_text(52, 40)),
        (99, noisy_tail_text),
    ]
    scored_rows = model.score(create_documents_df(spark, rows)).collect()
    scores = dict(scored_rows)
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[0] == scores[1] == scores[2] == 0.5
    assert scores[99] < 0.1 and scores[None] > 0.9


def test_predicts_held_out_languages_without_label_leakage(spark, data_dir, tmp_path):
    rows = read_stored_rows(data_dir)
    masked_rows = [
        (doc_id, text, "xx" if is_held_out(doc_id) else lang)
        for doc_id, text, lang, *_ in rows
    ]
    predictions = sorted(
        language_predictions(
            spark, write_corpus(tmp_path, documents=masked_rows)
        ).collect()
    )
    assert [row[:2] for row in predictions] == [
        (row[0], is_held_out(row[0])) for row in sorted(rows)
    ]
    assert (
        mean(
            row.lang_pred == expected[2]
            for row, expected in zip(predictions, sorted(rows))
            if row.held_out
        )
        > 0.96
    )
    assert all(0 <= row.score <= 1 and row.lang_pred != "xx" for row in predictions)


def test_distinguishes_similar_languages_within_a_family(spark):
    alphabets = {
        "da": "aeinrstø",
        "sv": "aeinrstö",
        "nb": "aeinrstk",
        "ru": "аеинрст",
        "uk": "аеінрст",
        "ja": "あいうえお",
    }
    examples = [
        (lang, alphabet) for lang, alphabet in alphabets.items() for _ in range(12)
    ] + [(None, "xyz")]
    train_rows = [
        (doc_id, generate_text(doc_id, 60, alphabet), lang)
        for doc_id, (lang, alphabet) in enumerate(examples)
    ]
    model = LanguageIdentifier.fit(create_documents_df(spark, train_rows))
    assert len(model.machines) == 3 + 3 + 1

    test_rows = [
        (-1 - i, generate_text(999, 30, alphabet).upper())
        for i, alphabet in enumerate(alphabets.values())
    ]
    rows = [*test_rows, *enumerate(EDGE_CASE_TEXTS), (None, "?"), (None, "?")]
    predictions = model.predict(create_documents_df(spark, rows)).collect()
    by_id = {row.doc_id: row for row in predictions}
    assert [by_id[doc_id].lang_pred for doc_id, _ in test_rows] == list(alphabets)
    assert [by_id[doc_id].family for doc_id, _ in test_rows] == ["germanic"] * 3 + [
        "slavic"
    ] * 2 + ["ja"]
    undetermined = [
        (row.doc_id, row.score) for row in predictions if row.lang_pred == "und"
    ]
    assert row_multiset(undetermined) == row_multiset(
        (doc_id, 0.0) for doc_id in (0, 1, 2, 8, None, None)
    )


def test_training_rows_with_duplicate_ids_keep_their_own_language_labels(spark):
    alphabets = {"da": "aeinrst", "ru": "аеинрст", "ja": "あいうえお"}
    train_rows = [
        (7, generate_text(seed, 60, alphabet), lang)
        for lang, alphabet in alphabets.items()
        for seed in range(12)
    ]
    test_df = create_documents_df(
        spark,
        enumerate(generate_text(999, 60, alphabet) for alphabet in alphabets.values()),
    )
    predictions = sorted(
        LanguageIdentifier.fit(create_documents_df(spark, train_rows))
        .predict(test_df)
        .collect()
    )
    assert [row.lang_pred for row in predictions] == list(alphabets)
    assert min(row.score for row in predictions) > 0.9


def test_labels_are_deduplicated_for_skewed_join_key(spark, tiny_slices, no_broadcasts):
    docs = create_documents_df(spark, [(int(i > 0), f"text {i}") for i in range(100)])
    labels_df = create_df(
        spark, [(0, 0), (None, 0), (1, None), *[(1, 1)] * 100], "doc_id INT, label INT"
    )
    texts, labels = sample_labelled_texts(
        docs, labels_df, max_examples=500, max_bytes=5000
    )
    assert row_multiset(zip(texts.to_pylist(), labels)) == row_multiset(
        (f"text {i}", int(i > 0)) for i in range(100)
    )
