from collections import Counter
from math import log1p

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_stored_rows,
    word_ngrams,
    words_of,
)
from tests.support import row_multiset, create_df
from weirline.llm import wand
from weirline.llm.decontamination import (
    LeakSearchConfig,
    drop_contaminated,
    find_leaks,
    split_items,
)
from weirline.llm.queries import benchmark_leaks
from weirline.llm.wand import BlockMaxIndex

ITEM_SCHEMA = "item_id BIGINT, question STRING, answer STRING"


def generate_item_text(seed: int, num_words: int) -> str:
    """Generate a synthetic benchmark question or answer."""
    return generate_text(seed, num_words, vocabulary=20_000)


@pytest.mark.parametrize("threshold", [0.2, 0.6, 1.0])
@pytest.mark.parametrize("cells_per_step", [50, 10**6])
def test_wand_matches_brute_force_scoring(monkeypatch, threshold, cells_per_step):
    monkeypatch.setattr(wand, "_CELLS_PER_STEP", cells_per_step)
    rng = np.random.default_rng(0)
    weights = rng.random((37, 60)) * (rng.random((37, 60)) < 0.08) + np.eye(37, 60)
    weights /= weights.sum(axis=1, keepdims=True)
    index = BlockMaxIndex.build(*np.nonzero(weights), weights[weights > 0])
    query_mask = rng.random((300, len(index.terms))) < rng.random((300, 1))
    scores = query_mask @ weights[:, index.terms].T

    hits = sorted(
        index.search(
            *(np.tile(indices, 2) for indices in np.nonzero(query_mask)), threshold
        )
    )
    assert (
        [list(hit[:2]) for hit in hits]
        == np.argwhere(scores >= threshold - 1e-9).tolist()
        != []
    )
    assert [hit[2] for hit in hits] == pytest.approx([scores[hit[:2]] for hit in hits])


def test_finds_all_leaks_in_sample_corpus_without_false_positives(spark, data_dir):
    docs = {doc_id: words_of(text) for doc_id, text, *_ in read_stored_rows(data_dir)}
    items = {
        item_id: words_of(text)
        for item_id, text in read_stored_rows(data_dir, "benchmark")
    }
    exact_matches = {
        (doc, item)
        for doc in docs
        for item in items
        if " ".join(items[item]) in " ".join(docs[doc])
    }
    leaks = row_multiset(benchmark_leaks(spark, data_dir), "doc_id", "item_id")
    assert set(leaks) >= exact_matches != set() and set(leaks.values()) == {1}
    for doc, item in set(leaks) - exact_matches:
        trigrams = set(word_ngrams(items[item], 3))
        assert len(trigrams & set(word_ngrams(docs[doc], 3))) > len(trigrams) / 2


@pytest.mark.parametrize("shard_words", [10**6, 50])
def test_leak_detection_criteria_and_scores(spark, shard_words):
    question = generate_item_text(1, 40)
    answer = generate_item_text(2, 8)
    long_question = generate_item_text(3, 150)
    items = [
        (1, question, answer),
        (1, question, answer),
        (2, long_question, None),
        (3, generate_item_text(4, 30), "x"),
        (4, "?!", None),
    ]
    items.append((None, generate_item_text(5, 20), ""))
    rows = [
        (
            100 + offset,
            f"{generate_text(offset, offset)} {question} {answer} {generate_text(0, 200)}",
        )
        for offset in range(0, 140, 7)
    ]
    rows += [
        (20, f"{question.upper().replace(' ', ', ')}?\n“{answer}”"),
        (21, f"{question} {generate_item_text(6, 8)}"),
        (22, " ".join(sorted(words_of(f"{question} {answer}")))),
        (23, " ".join(words_of(question)[:12])),
        (24, f"{generate_text(7, 700_001)} {long_question}"),
        (None, generate_item_text(5, 20)),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    leaks = find_leaks(
        create_documents_df(spark, rows),
        create_df(spark, items, ITEM_SCHEMA),
        LeakSearchConfig(shard_words=shard_words),
    ).collect()
    expected = [(doc_id, 1, 1.0, 1.0) for doc_id in (20, *range(100, 240, 7))]
    expected += [(21, 1, 1.0, 0.0), (24, 2, 1.0, None), (None, None, 1.0, None)]
    assert row_multiset(
        (row.doc_id, row.item_id, row.question_overlap, row.answer_overlap)
        for row in leaks
    ) == row_multiset(expected)

    indexed_items = [
        words_of(f"{question} {answer or ''}")
        for _, question, answer in (*items[1:4], items[5])
    ]
    doc_freq = Counter(word for words in indexed_items for word in set(words))
    saturation = 1.2 * (0.25 + 0.75 * 48 * 4 / 249)
    bm25 = {
        word: log1p((4.5 - doc_freq[word]) / (doc_freq[word] + 0.5))
        * tf
        / (tf + saturation)
        for word, tf in Counter(indexed_items[0]).items()
    }
    matched_weight = sum(bm25.get(word, 0) for word in set(words_of(dict(rows)[21])))
    assert [row.score for row in leaks if row.doc_id == 21] == [
        pytest.approx(matched_weight / sum(bm25.values()))
    ]


def test_drops_only_contaminated_rows(spark):
    text = generate_item_text(1, 20)
    clean_rows = [(1, generate_text(1, 50)), (None, None), (2, ""), (2, "")]
    docs = create_documents_df(
        spark, [*clean_rows, (1, text), (None, text), (None, text)]
    )
    result_df = drop_contaminated(
        docs, create_df(spark, [(1, text, None)], ITEM_SCHEMA)
    )
    assert result_df.dtypes == docs.dtypes
    assert row_multiset(result_df, "doc_id", "text") == row_multiset(clean_rows)


def test_items_are_split_into_question_and_answer(spark):
    rows = enumerate(
        ["Who? And why? For no reason", "a b c d e f g h", "Is it so?", None]
    )
    expected = [
        (0, "Who? And why?", "For no reason"),
        (1, "a b c d e f", "g h"),
        (2, "Is it so?", ""),
    ]
    assert row_multiset(
        split_items(create_df(spark, rows, "item_id BIGINT, text STRING"))
    ) == row_multiset(expected)


@pytest.mark.parametrize("shard_words", [10**6, 50])
def test_detects_partial_leaks_at_any_position(spark, shard_words):
    item1 = words_of(generate_item_text(11, 60))
    item2 = words_of(generate_item_text(12, 200))
    items = [
        (1, " ".join(item1[:45]), " ".join(item1[45:])),
        (2, " ".join(item2[:8]), " ".join(item2[8:])),
    ]
    items.append((3, generate_item_text(13, 50), generate_item_text(14, 8)))
    cases = [
        ("answer alone", 3, words_of(items[2][2])),
        ("answer with a word changed", 1, [*item1[45:52], "changed", *item1[53:]]),
        ("question of a long answer", 2, item2[:8]),
        ("half of the item", 1, item1[:30]),
        *(
            (f"13 words from {start}", 1, item1[start : start + 13])
            for start in range(48)
        ),
        *(
            (f"13 words from {start}", 2, item2[start : start + 13])
            for start in (0, 90, 187)
        ),
        ("12 words across the split", None, item1[39:51]),
        ("half of the item out of order", None, sorted(item1[:30])),
    ]
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, prefix_len)} {' '.join(words)} {generate_text(prefix_len, suffix_len)}",
        )
        for doc_id, (*_, words) in enumerate(cases)
        for prefix_len, suffix_len in [(0, 0), (58, 200), (122, 200), (250, 0)]
    ]
    leaks = find_leaks(
        create_documents_df(spark, rows),
        create_df(spark, items, ITEM_SCHEMA),
        LeakSearchConfig(shard_words=shard_words),
    ).collect()
    expected = [(name, item_id) for name, item_id, _ in cases if item_id] * 4
    assert row_multiset(
        (cases[row.doc_id][0], row.item_id) for row in leaks
    ) == row_multiset(expected)


def test_ngram_matches_do_not_cross_document_boundaries(spark):
    words = words_of(generate_item_text(11, 60))
    docs = create_documents_df(
        spark, [(1, " ".join(words[:10])), (2, " ".join(words[10:20]))] * 50
    )
    assert (
        find_leaks(
            docs, create_df(spark, [(1, " ".join(words), None)], ITEM_SCHEMA)
        ).collect()
        == []
    )
