from math import log2, sqrt
from statistics import mean

import pytest
from pyspark.sql.functions import lit

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    count_repeated_words,
    read_stored_rows,
    words_of,
    write_corpus,
)
from tests.support import row_multiset
from weirline.llm.quality_rules import (
    assess_quality,
    jensen_shannon_distance,
    filter_by_quality,
)
from weirline.llm.queries import quality_verdicts


def reference_quality_counts(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    n_symbols, n_repeated = sum(
        (text or "").count(symbol) for symbol in "#*$%&|<>"
    ), count_repeated_words(words)
    base_failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def test_counts_match_reference_and_verdicts_agree_with_labels(
    spark, data_dir, tmp_path
):
    filler = [f"w{i}" for i in range(100_000)]
    boundary_texts = [
        " ".join([*"abcde", *filler[:size], *"abcde"]) for size in (39, 40, 100_000)
    ]
    edge_cases = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        "a a a a a",
        "a a a a a a",
        "x\n \n \nx\nx\r\n<y>\n<y>",
    ]
    rows = [*read_stored_rows(data_dir), *enumerate(edge_cases, -100)]
    result_df = quality_verdicts(spark, write_corpus(tmp_path, documents=rows))
    verdicts = result_df.collect()
    assert row_multiset(row[:7] for row in verdicts) == row_multiset(
        (doc_id, *reference_quality_counts(text)) for doc_id, text, *_ in rows
    )
    assert {row.kept for row in verdicts if row.base_failed} == {False}

    quality_labels = {
        doc_id: label for doc_id, label, _ in read_stored_rows(data_dir, "labels")
    }
    assert (
        mean(
            row.kept
            for row in verdicts
            if quality_labels.get(row.doc_id) == 1 and not row.base_failed
        )
        > 0.99
    )
    assert (
        mean(
            row.kept
            for row in verdicts
            if quality_labels.get(row.doc_id) == 0 and not row.base_failed
        )
        < 0.1
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan for node in ("Python", "Pandas", "Arrow", "SortMergeJoin")
    )


def test_jensen_shannon_distance(spark):
    pairs = [
        ([2, 6], [1, 3]),
        ([5, 0], [0, 1]),
        ([1, 1], [1, 0]),
        ([0, 0], [1, 1]),
        ([1, 1], None),
    ]
    histograms = ([lit(counts).cast("array<int>") for counts in pair] for pair in pairs)
    distances_df = spark.range(1).select(
        *(jensen_shannon_distance(*pair) for pair in histograms)
    )
    partial_overlap_distance = sqrt(
        (0.5 * log2(0.5 / 0.75) + 0.5 * log2(0.5 / 0.25) + log2(1 / 0.75)) / 2
    )
    assert list(distances_df.first()) == [
        0,
        1,
        pytest.approx(partial_overlap_distance),
        None,
        None,
    ]


def test_filter_uses_per_language_reference_and_exempts_short_texts(
    spark, no_broadcasts
):
    clean = [(i, generate_text(i, 200), "xa") for i in range(30)]
    clean += [(i, generate_text(i, 200, "KLMOU"), "xb") for i in range(30, 42)]
    retained = [
        (50, generate_text(50, 12, "klmou"), "xa"),
        (51, generate_text(51, 200, "bdf"), "rare"),
    ]
    retained += [(None, generate_text(52, 200), None)] * 2
    rejected = [
        (60, generate_text(60, 200, "KLMOU"), "xa"),
        (61, generate_text(61, 200, "klmou"), "xa"),
        (62, generate_text(62, 200).replace(" ", "$$$ "), None),
        (63, None, "xa"),
        *[(None, generate_text(52, 200, "gh"), None)] * 2,
    ]
    docs_df = create_documents_df(spark, clean + retained + rejected)
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert row_multiset(filtered_df, "doc_id", "text", "lang") == row_multiset(
        clean + retained
    )


def test_null_language_uses_nearest_language_reference(spark):
    clean = [(None, generate_text(seed, 200), "xa") for seed in range(12)]
    clean += [(None, generate_text(seed, 200, "klmou"), "xb") for seed in range(12)]
    # The last text is synthetic gibberish: its letters are ordinary, but its words match neither language.
    texts = [
        generate_text(20, 200),
        generate_text(21, 200, "klmou"),
        generate_text(22, 200, "bcdfg"),
    ]
    rows = [
        (3 * i + j, text, lang)
        for i, text in enumerate(texts)
        for j, lang in enumerate([None, "xa", "xb"])
    ]
    verdicts = sorted(
        assess_quality(create_documents_df(spark, clean + rows))
        .where("doc_id IS NOT NULL")
        .collect()
    )
    distances = [row.word_distance for row in verdicts]
    assert distances[::3] == list(map(min, distances[1::3], distances[2::3]))
    assert [(row.base_failed, row.kept) for row in verdicts[::3]] == [
        (False, True),
        (False, True),
        (False, False),
    ]


def test_skips_word_distance_without_any_language_reference(spark):
    assert row_multiset(
        assess_quality(create_documents_df(spark, [(1, generate_text(1, 200), None)])),
        "word_distance",
        "kept",
    ) == row_multiset([(None, True)])
