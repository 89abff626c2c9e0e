import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_stored_rows,
    words_of,
    reference_substring_dedup,
)
from tests.support import row_multiset
from weirline.llm import substring_dedup
from weirline.llm.queries import removed_repeats
from weirline.llm.substring_dedup import remove_repeated_substrings, find_repeated_spans


def assert_matches_brute_force(spark, texts, k):
    cleaned_rows = remove_repeated_substrings(
        create_documents_df(spark, enumerate(texts, -3)), k
    ).collect()
    actual = [
        (row.n_words, row.n_removed, words_of(row.text))
        for row in sorted(cleaned_rows, key=lambda row: row.document[0])
    ]
    word_counts = [len(words_of(text)) for text in texts]
    assert actual == [
        (n_words, n_words - len(retained_words), retained_words)
        for n_words, retained_words in zip(
            word_counts, reference_substring_dedup(texts, k)
        )
    ]


def test_sample_corpus_matches_reference(spark, data_dir):
    doc_ids, texts, *_ = zip(*sorted(read_stored_rows(data_dir)))
    expected = [
        (
            doc_id,
            len(words),
            len(words) - len(retained_words),
            sha256(" ".join(retained_words).encode()).hexdigest(),
        )
        for doc_id, words, retained_words in zip(
            doc_ids, map(words_of, texts), reference_substring_dedup(texts)
        )
    ]
    assert row_multiset(removed_repeats(spark, data_dir)) == row_multiset(expected)


@pytest.mark.parametrize(("k", "alphabet"), [(3, "abcdefghij"), (12, "ab")])
def test_graph_with_branches_and_cycles_matches_brute_force(
    spark, tiny_slices, no_broadcasts, k, alphabet
):
    rng = random.Random(k)
    texts = [" ".join(rng.choices(alphabet, k=rng.randrange(80))) for _ in range(60)]
    assert_matches_brute_force(
        spark,
        [*texts, *EDGE_CASE_TEXTS, "p q r " * 20, *texts[:5], *EDGE_CASE_TEXTS],
        k,
    )


def test_edge_hash_collisions_cause_no_false_positives(spark, monkeypatch):
    original_walks = substring_dedup._walks

    def build_colliding_walks(segments_df, k):
        colliding_hashes = {
            name: expr(f"if({name} != 0 AND {name} % 4 = 0, 4, {name})")
            for name in ("edge", "successor")
        }
        return original_walks(segments_df, k).withColumns(colliding_hashes)

    monkeypatch.setattr(substring_dedup, "_walks", build_colliding_walks)
    texts = [
        f"{generate_text(seed, 30)} {generate_text(100 + seed % 4, 15 + seed)} {generate_text(-seed - 1, 30)}"
        for seed in range(20)
    ]
    assert_matches_brute_force(spark, texts, 20)


def test_non_branching_passage_produces_single_span(spark):
    passage = generate_text(0, 200)
    docs_df = create_documents_df(
        spark, [(i, f"own{i} {passage} end{i}") for i in range(40)]
    )
    assert {
        row.doc_id: row.spans for row in find_repeated_spans(docs_df).collect()
    } == dict.fromkeys(range(1, 40), [(1, 200)])


def test_skewed_join_on_common_passage_matches_brute_force(
    spark, tiny_slices, no_broadcasts
):
    passage = generate_text(0, 21)
    assert_matches_brute_force(spark, [f"own{i} {passage}" for i in range(150)], 20)


def test_handles_whitespace_duplicate_rows_null_ids_and_long_texts(spark):
    passage = generate_text(1, 20)
    long_text = " ".join(f"w{i}" for i in range(400_000))
    first_row = (None, f" {passage}\n")
    later_row = (2**62, f"Title\n\nfirst  {passage}\tlast\nline")
    rows = [
        first_row,
        first_row,
        later_row,
        later_row,
        (5, f"{long_text} {long_text[:189]}"),
        (6, " ".join(words_of(passage)[:19])),
    ]
    cleaned_df = remove_repeated_substrings(create_documents_df(spark, rows))
    trimmed_row = (2**62, "Title\n\nfirst  last\nline")
    assert row_multiset(cleaned_df, "document.doc_id", "text") == row_multiset(
        [first_row, first_row, trimmed_row, trimmed_row, (5, long_text), rows[-1]]
    )
    assert cleaned_df.first().document.spans == "extra"


def test_chunked_bucket_emits_each_shared_run_once():
    def make_chunk(*runs):
        minimizers, owners = map(np.array, zip(*runs))
        ones = np.ones_like(owners)
        return {
            "minimizer": minimizers,
            "owner": owners,
            "start": ones,
            "length": ones,
            "shared": ones == 0,
        }

    output_batches = substring_dedup._find_shared_runs(
        0, [make_chunk((7, 1), (8, 2)), make_chunk((7, 3), (9, 4)), make_chunk((7, 5))]
    )
    assert [batch["owner"].tolist() for batch in output_batches] == [[], [1, 3], [5]]
