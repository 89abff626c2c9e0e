"""Detect licence notices with an exact set-similarity join, using only built-in Spark functions.

Templates are grouped by length. For each group, the text is split into overlapping blocks twice as long as the
group's longest template. Every notice therefore fits in one block regardless of line wrapping, while the words of a
short title must still occur close together. A block matches a template if it contains enough of the template's
distinct words. Words are sorted by ascending corpus frequency, and the prefix, length and positional filters of
Xiao et al. (2008) prune candidate pairs without introducing false negatives.
"""

import math
import re
from collections.abc import Mapping, Sequence
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from weirline.llm.corpus import store, select_texts
from weirline.llm.expressions import ascii_lower, let, split_words

CONTAINMENT_THRESHOLD = 0.9

# Phrases that explicitly name a licence, mapped to their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Each licence's title, standard notice and common variants. Where the notices of related licences differ by only a
# word or two, as in the GNU and Creative Commons families, the templates are the distinguishing clauses, because a
# full notice would also match the related licences.
TEMPLATES = (
    ("agpl", "GNU Affero General Public License"),
    ("agpl", "GNU AGPL"),
    ("agpl", "AGPLv3"),
    ("agpl", "SPDX-License-Identifier: AGPL"),
    ("all-rights-reserved", "All rights reserved"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "Licensed under Apache 2.0"),
    ("apache", "Under the Apache Software License"),
    ("apache", "apache.org/licenses/LICENSE-2.0"),
    ("apache", "SPDX-License-Identifier: Apache"),
    (
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ),
    ("bsd", "Under the BSD License"),
    ("bsd", "Governed by a BSD-style license"),
    ("bsd", "SPDX-License-Identifier: BSD"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met: Redistributions of source code must retain the above copyright "
        "notice, this list of conditions and the following disclaimer.",
    ),
    ("cc-by", "Licensed under a Creative Commons Attribution License"),
    ("cc-by", "Licensed under CC BY"),
    ("cc-by", "Creative Commons Attribution License"),
    ("cc-by", "Creative Commons Attribution Licence"),
    ("cc-by", "Creative Commons Attribution 4.0 International"),
    ("cc-by", "Creative Commons Attribution 3.0 Unported"),
    ("cc-by", "creativecommons.org/licenses/by"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nc", "Creative Commons Attribution Non-Commercial"),
    ("cc-by-nc", "Licensed under CC BY-NC"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nc", "creativecommons.org/licenses/by-nc"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivs"),
    ("cc-by-nd", "Creative Commons Attribution No Derivatives"),
    ("cc-by-nd", "CC BY-ND"),
    ("cc-by-nd", "creativecommons.org/licenses/by-nd"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc-by-sa", "Creative Commons Attribution-Share Alike"),
    ("cc-by-sa", "Licensed under CC BY-SA"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by-sa", "creativecommons.org/licenses/by-sa"),
    ("cc0", "CC0 Public Domain Dedication"),
    ("cc0", "CC0 1.0"),
    ("cc0", "Under CC0"),
    ("cc0", "Creative Commons Public Domain Dedication"),
    ("cc0", "creativecommons.org/publicdomain/zero"),
    ("cc0", "Has waived all copyright and related or neighboring rights"),
    (
        "cc0",
        "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring "
        "rights to this software to the public domain worldwide. This software is distributed without any warranty.",
    ),
    ("gpl", "Licensed under the GNU General Public License"),
    (
        "gpl",
        "You can redistribute it and/or modify it under the terms of the GNU General Public License",
    ),
    ("gpl", "GNU General Public Licence"),
    ("gpl", "Under the GNU GPL"),
    ("gpl", "Licensed under GPL"),
    ("gpl", "GPLv2"),
    ("gpl", "GPLv3"),
    ("gpl", "SPDX-License-Identifier: GPL"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
    ),
    ("isc", "Under the ISC License"),
    ("isc", "SPDX-License-Identifier: ISC"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("lgpl", "GNU Lesser General Public License"),
    ("lgpl", "GNU Lesser General Public Licence"),
    ("lgpl", "GNU LGPL"),
    ("lgpl", "LGPLv2"),
    ("lgpl", "LGPLv3"),
    ("lgpl", "SPDX-License-Identifier: LGPL"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    ("mit", "Under the MIT License"),
    ("mit", "Under the MIT Licence"),
    ("mit", "Governed by MIT-style license"),
    ("mit", "opensource.org/licenses/MIT"),
    ("mit", "SPDX-License-Identifier: MIT"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions:",
    ),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    ("mpl", "Mozilla Public License"),
    ("mpl", "SPDX-License-Identifier: MPL"),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    ("unlicense", "Under the Unlicense"),
    ("unlicense", "SPDX-License-Identifier: Unlicense"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled "
        "binary, for any purpose, commercial or non-commercial, and by any means.",
    ),
)

# Maximum word count of a title or clause template. Longer templates are full notices and use separate blocks.
CLAUSE_WORDS = 20

# All ASCII characters except digits and lowercase letters.
_SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"


def _tokenize(text: str) -> list[str]:
    return re.findall(
        f"[^{_SEPARATORS}]+",
        text.translate(str.maketrans(ascii_uppercase, ascii_lowercase)),
    )


def _words_literal(words: Sequence[str]) -> Column:
    return split(lit(" ".join(words)), " ")


def _find_phrase_matches(words: Column, phrases: Mapping[str, str]) -> Column:
    """Return a ``(start, label)`` struct for every exact phrase match in ``words``."""
    tokenized_phrases = [
        (_tokenize(phrase), label) for phrase, label in phrases.items()
    ]
    first_words = sorted({phrase[0] for phrase, _ in tokenized_phrases})

    def find_matches_at(start: Column) -> Column:
        def match_phrase(phrase: list[str], label: str) -> Column:
            is_match = F.slice(words, start + 1, len(phrase)) == _words_literal(phrase)
            return when(
                is_match,
                struct(start.cast("long").alias("start"), lit(label).alias("label")),
            )

        return array(
            *(match_phrase(phrase, label) for phrase, label in tokenized_phrases)
        )

    starts = array_compact(
        transform(words, lambda word, start: when(word.isin(first_words), start))
    )
    return array_compact(flatten(transform(starts, find_matches_at)))


def _block_word_sets(
    words: Column, templates: Sequence[tuple[str, list[str]]]
) -> Column:
    """Return each block's distinct words that also occur in ``templates``; other words cannot add to an overlap."""
    vocabulary = sorted({word for _, template in templates for word in template})
    stride = max(len(template) for _, template in templates)

    def split_into_blocks(masked: Column) -> Column:
        starts = sequence(
            lit(1), greatest(F.size(masked) - stride, lit(1)), lit(stride)
        )
        return transform(
            starts,
            lambda start: array_compact(
                array_distinct(F.slice(masked, start, 2 * stride))
            ),
        )

    return let(
        transform(words, lambda word: when(word.isin(*vocabulary), word)),
        split_into_blocks,
    )


def _build_prefix_index(
    templates: Sequence[tuple[str, list[str]]],
    word_order: list[str],
    containment: float,
) -> pa.Table:
    """Build one row per template prefix word. A block that meets the minimum overlap contains at least one of them."""
    word_ranks = {word: rank for rank, word in enumerate(word_order)}
    rows = []
    for label, words in templates:
        template = sorted(set(words), key=word_ranks.__getitem__)
        min_overlap = math.ceil(round(containment * len(template), 9))
        for pos, word in enumerate(template[: len(template) - min_overlap + 1]):
            rows.append(
                {
                    "word": word,
                    "label": label,
                    "template": template,
                    "needed": min_overlap,
                    "template_place": pos,
                }
            )
    return pa.Table.from_pylist(rows)


def containment_join(
    blocks_df: DataFrame, templates: Sequence[tuple[str, list[str]]], containment: float
) -> DataFrame:
    """Join each ``(row, block)`` to the templates that meet the threshold, returning ``row``, ``label``, ``contained``.

    ``contained`` is the containment ratio. A pair matches on its rarest shared word and may repeat for other words.
    """
    vocabulary = {word for _, words in templates for word in words}
    # Safe to collect and broadcast: at most one count per template word, and the index is no larger than the templates.
    word_counts = dict(
        blocks_df.select(explode("block").alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    word_order = sorted(vocabulary, key=lambda word: (word_counts.get(word, 0), word))
    prefix_index = _build_prefix_index(templates, word_order, containment)
    min_block_size = min(prefix_index["needed"].to_pylist())

    size = F.size("block")
    min_overlap = col("needed")
    ordered_df = blocks_df.filter(size >= min_block_size).withColumn(
        "block", array_intersect(_words_literal(word_order), "block")
    )
    probes_df = ordered_df.select(
        "*",
        posexplode(F.slice("block", 1, size - min_block_size + 1)).alias(
            "place", "word"
        ),
    )
    length_filter = size >= min_overlap
    positional_filter = (
        least(size - col("place"), F.size("template") - col("template_place"))
        >= min_overlap
    )
    overlap = F.size(array_intersect("block", "template"))
    return (
        probes_df.join(
            broadcast(blocks_df.sparkSession.createDataFrame(prefix_index)), "word"
        )
        .filter(length_filter & positional_filter & (overlap >= min_overlap))
        .select("row", "label", (overlap / F.size("template")).alias("contained"))
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    containment: float = CONTAINMENT_THRESHOLD,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, phrase matches (``places``), sorted ``template_labels`` and ``score``.

    The score is the highest containment ratio of a matching template in any one block, or 0 if nothing matches, as
    for empty text. Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A notice
    that includes another licence's wording, as an LGPL notice can, gets both labels.
    """
    tokenized_templates = [(label, _tokenize(text)) for label, text in templates]
    if not (
        0 < containment <= 1
        and tokenized_templates
        and phrases
        and all(words for _, words in tokenized_templates)
    ):
        raise ValueError(
            "need a containment above 0 and up to 1, a phrase, and templates that all have words"
        )
    groups: dict[str, list] = {}
    for label, words in tokenized_templates:
        groups.setdefault(
            "clauses" if len(words) <= CLAUSE_WORDS else "notices", []
        ).append((label, words))

    words = col("words")
    words_df = select_texts(docs).select(
        "doc_id", split_words(ascii_lower(col("text")), _SEPARATORS).alias("words")
    )
    scanned_df = store(
        words_df.select(
            monotonically_increasing_id().alias("row"),
            "doc_id",
            F.size(words).cast("long").alias("n_words"),
            _find_phrase_matches(words, phrases).alias("places"),
            *(
                _block_word_sets(words, group).alias(name)
                for name, group in groups.items()
            ),
        )
    )
    group_match_dfs = (
        containment_join(
            scanned_df.select("row", explode(name).alias("block")), group, containment
        )
        for name, group in groups.items()
    )
    matches_df = reduce(lambda acc, df: acc.union(df), group_match_dfs)
    labels_df = matches_df.groupBy("row").agg(
        collect_set("label").alias("labels"), F.max("contained").alias("score")
    )
    return scanned_df.join(labels_df, "row", "left").select(
        "doc_id",
        "n_words",
        "places",
        sort_array(coalesce("labels", array())).alias("template_labels"),
        coalesce("score", lit(0.0)).alias("score"),
    )
