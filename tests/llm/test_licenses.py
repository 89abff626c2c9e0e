import random
import re

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    lowercase_ascii,
    generate_text,
    read_stored_rows,
    word_ngrams,
    write_corpus,
)
from tests.support import row_multiset
from weirline.llm.licenses import (
    CLAUSE_WORDS,
    CONTAINMENT_THRESHOLD,
    PHRASES,
    TEMPLATES,
    scan_licenses,
)
from weirline.llm.queries import license_findings


def reference_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def reference_template_matches(
    text: str | None, templates=TEMPLATES, containment=CONTAINMENT_THRESHOLD
) -> tuple[set[str], float]:
    """Compare every block with every template and return the matching labels and their best containment score."""
    words, tokenized, scores = (
        reference_words(text),
        [(label, reference_words(notice)) for label, notice in templates],
        [],
    )
    for is_clause in {len(notice) <= CLAUSE_WORDS for _, notice in tokenized}:
        group = [
            (label, notice)
            for label, notice in tokenized
            if (len(notice) <= CLAUSE_WORDS) == is_clause
        ]
        stride, template_sets = max(len(notice) for _, notice in group), [
            (label, set(notice)) for label, notice in group
        ]
        blocks = [
            set(words[start : start + 2 * stride])
            for start in range(0, len(words), stride)
        ]
        scores += [
            (label, len(block & template) / len(template))
            for label, template in template_sets
            for block in blocks
        ]
    matches = [(label, score) for label, score in scores if score >= containment]
    return {label for label, _ in matches}, max(
        (score for _, score in matches), default=0.0
    )


def reference_license_scan(text: str | None) -> tuple:
    words = reference_words(text)
    hits = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start, ngram in enumerate(word_ngrams(words, len(phrase.split())))
        if " ".join(ngram) == phrase
    ]
    starts = [start for start, _ in hits]
    phrase_labels = {label for _, label in hits}
    template_labels, score = reference_template_matches(text)
    labels = (
        ",".join(sorted(label_set))
        for label_set in (phrase_labels, phrase_labels | template_labels)
    )
    return (
        len(words),
        len(hits),
        min(starts, default=None),
        max(starts, default=None),
        *labels,
        score,
    )


def test_findings_match_reference_on_sample_and_edge_case_texts(
    spark, data_dir, tmp_path
):
    wrapped_notice = "# Redistribution and use in source\n# and binary forms, with or\n# without modifications, are permitted"
    edge_cases = [
        *EDGE_CASE_TEXTS,
        "CC-BY cc_by cc cc by",
        "mıt license, mit\xa0license, MIT",
        f"{generate_text(0, 100_003)}\n{wrapped_notice}",
    ]
    rows = [*read_stored_rows(data_dir), *enumerate(edge_cases, -len(edge_cases))]
    result_df = license_findings(spark, write_corpus(tmp_path, documents=rows))
    findings = result_df.collect()
    assert row_multiset(findings) == row_multiset(
        (doc_id, *reference_license_scan(text)) for doc_id, text, *_ in rows
    )
    assert [(row.base_labels, row.labels) for row in findings if row.doc_id == -1] == [
        ("", "bsd")
    ]
    assert {"cc-by,cc-by-nc", "all-rights-reserved", "mit", ""} <= {
        row.labels for row in findings
    }
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan
        for node in ("Python", "Pandas", "Arrow", "NestedLoop", "Cartesian")
    )


@pytest.mark.parametrize("containment", [0.6, 1.0])
def test_candidate_filters_have_no_false_negatives_on_similar_templates(
    spark, containment
):
    rng = random.Random(1)
    alphabet = "abcdefghijklmnopqrstuvwxyz"
    templates = [
        (f"t{i}", " ".join(rng.choices(alphabet, k=rng.randint(3, 10))))
        for i in range(25)
    ]
    rows = [
        (i % 90 or None, " ".join(rng.choices(alphabet, k=rng.randrange(45))))
        for i in range(200)
    ]
    rows += rows[:10]
    findings = scan_licenses(
        create_documents_df(spark, rows), templates, containment=containment
    ).collect()
    expected = [
        (doc_id, *reference_template_matches(text, templates, containment))
        for doc_id, text in rows
    ]
    assert row_multiset(
        (row.doc_id, row.score, *row.template_labels) for row in findings
    ) == row_multiset(
        (doc_id, score, *sorted(labels)) for doc_id, labels, score in expected
    )


def test_labels_reworded_notices_and_ignores_scattered_words(spark):
    # These notices are synthetic test data.
    expected = {
        "distributed under the terms of the Creative Commons Attribution License": [
            "cc-by"
        ],
        "Text is available under CC BY-SA 4.0": ["cc-by-sa"],
        "a Creative Commons Attribution Non-Commercial No Derivatives licence": [
            "cc-by",
            "cc-by-nc",
            "cc-by-nd",
        ],
        "The data are released under CC0.": ["cc0"],
        "The contents of this file are subject to the Mozilla Public License Version 1.1": [
            "mpl"
        ],
        "Use of this source code is governed by a BSD-style license": ["bsd"],
        "// SPDX-License-Identifier: LGPL-2.1-or-later": ["lgpl"],
        "Released under the GNU GPL, version 2": ["gpl"],
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License": [
            "gpl"
        ],
        "Redistribution and use in source and object form, with or without changes, are permitted provided that the "
        "following conditions are met: 1. Redistributions of source code and binary must retain the above copyright "
        "notice, this list of conditions and the following disclaimer.": ["bsd"],
        f"all {generate_text(1, 20, 'xyz')} rights {generate_text(2, 20, 'xyz')} reserved": [],
    }
    texts = [
        f"{generate_text(i, 13 * i, 'xyz')} {notice} {generate_text(i, 90, 'xyz')}"
        for i, notice in enumerate(expected)
    ]
    findings = sorted(
        scan_licenses(create_documents_df(spark, enumerate(texts))).collect()
    )
    assert dict(zip(expected, (row.template_labels for row in findings))) == expected
