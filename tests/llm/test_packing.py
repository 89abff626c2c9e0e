from collections import Counter, defaultdict
from functools import cache
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_stored_rows,
    write_corpus,
)
from tests.support import row_multiset
from weirline.llm import packing
from weirline.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    assign_chunks_to_sequences,
    plan_packs,
)
from weirline.llm.queries import packed_pieces
from weirline.llm.tokenization import Encoder, get_tokenizer_path
from weirline.session import default_settings

FRAGMENTS = [
    *"aZ7é日 \n\t\r.,'!\xa0\x85\x1c",
    "  ",
    "'s",
    "'ll",
    "the",
    "...",
    "<|endoftext|>",
]


@cache
def tokenizers_of(name: str) -> tuple[Tokenizer, Encoder]:
    definition = Path(get_tokenizer_path(name)).read_text(encoding="utf-8")
    return Tokenizer.from_str(definition), Encoder(definition)


def reference_token_ids(text: str | None, name: str = "byte_bpe_50k.json") -> list[int]:
    return tokenizers_of(name)[0].encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), max_size=4)
)
def test_chunked_encoding_matches_reference_tokenizer(name, texts):
    encoded = tokenizers_of(name)[1].encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == [reference_token_ids(text, name) for text in texts]


@given(st.lists(st.integers(1, 16), max_size=60))
def test_packing_plan_matches_worst_fit_decreasing(lengths):
    pack_sizes = []
    for length in sorted(lengths, reverse=True):
        fits = pack_sizes and pack_sizes[0] + length <= 16
        pack_sizes = sorted(
            [pack_sizes[0] + length, *pack_sizes[1:]] if fits else [length, *pack_sizes]
        )

    token_counts, chunk_counts = Counter(), Counter()
    for slots in plan_packs(Counter(lengths), 16):
        assert slots.first_rank == chunk_counts[slots.length]
        chunk_counts[slots.length] += slots.packs
        for sequence_id in range(
            slots.first_sequence, slots.first_sequence + slots.packs
        ):
            assert slots.offset == token_counts[sequence_id]
            token_counts[sequence_id] += slots.length
    assert (sorted(token_counts.values()), sorted(token_counts), chunk_counts) == (
        pack_sizes,
        list(range(len(pack_sizes))),
        Counter(lengths),
    )


def test_packing_plan_size_is_bounded_for_large_corpus():
    assert (
        len(plan_packs({length: 10**12 // (length + 100) for length in range(1, 2049)}))
        < 500_000
    )


def test_packs_every_token_exactly_once(spark, data_dir, tmp_path):
    rows = [
        *read_stored_rows(data_dir),
        *enumerate(EDGE_CASE_TEXTS, -100),
        (-1, " a" * 2047),
        (-2, " a" * 2048),
    ]
    chunks = packed_pieces(spark, write_corpus(tmp_path, documents=rows)).collect()
    expected = []
    for doc_id, text, *_ in rows:
        token_ids = np.array([*reference_token_ids(text), 1], "<u4")
        chunks_by_start = {
            start: token_ids[start : start + 2048]
            for start in range(0, len(token_ids), 2048)
        }
        expected += [
            (doc_id, start, len(tokens), crc32(tokens), len(token_ids))
            for start, tokens in chunks_by_start.items()
        ]
    assert row_multiset(chunk[:5] for chunk in chunks) == row_multiset(expected)

    token_counts = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == token_counts[chunk.sequence_id]
        token_counts[chunk.sequence_id] += chunk.length
    assert max(token_counts.values()) <= 2048
    assert token_counts.total() > 0.99 * 2048 * len(token_counts)


@pytest.mark.parametrize("broadcast_slots", [1000, 0])
def test_sequences_preserve_all_rows_including_duplicates(
    spark, tiny_slices, monkeypatch, broadcast_slots
):
    monkeypatch.setattr(packing, "_MAX_BROADCAST_SLOTS", broadcast_slots)
    rows = [(i, generate_text(i, i % 9)) for i in range(20)] + [(None, "again")] * 25
    assigned_df = assign_chunks_to_sequences(
        tokenize_and_chunk(
            create_documents_df(spark, rows), get_tokenizer_path(), capacity=48
        ),
        capacity=48,
    )
    tokens_by_doc = defaultdict(list)
    for sequence in assemble_sequences(
        assigned_df, capacity=48, pad_id=70_000
    ).collect():
        token_ids = np.frombuffer(sequence.ids, "<u4").tolist()
        n_tokens = sequence.n_tokens
        assert token_ids[n_tokens:] == (
            [] if n_tokens.bit_count() == 1 else [70_000] * (48 - n_tokens)
        )
        for doc_id, start, end in zip(
            sequence.doc_ids, sequence.offsets, [*sequence.offsets[1:], n_tokens]
        ):
            tokens_by_doc[doc_id] += token_ids[start:end]
    assert tokens_by_doc == {
        doc_id: [*reference_token_ids(text), 1] * rows.count((doc_id, text))
        for doc_id, text in rows
    }


def test_identical_chunks_are_ranked_across_multiple_tasks(spark, tiny_slices):
    chunks_df = spark.range(1000).selectExpr("7L AS doc_id", "512L AS length")
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assignments = (
            assign_chunks_to_sequences(chunks_df)
            .selectExpr("sequence_id", "offset", "spark_partition_id() AS task")
            .collect()
        )
    assert row_multiset(row[:2] for row in assignments) == row_multiset(
        (i // 4, i % 4 * 512) for i in range(1000)
    )
    assert max(Counter(row.task for row in assignments).values()) < 500
