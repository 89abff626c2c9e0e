"""Pack documents into training sequences using shortest-pack-first histogram packing (Krell et al., 2021).

The planner only needs the histogram of chunk lengths, so planning time is independent of corpus size. Packs with
the same pattern are treated as one group. Each chunk is then assigned a slot by its rank among chunks of equal length.
"""

import heapq
from collections.abc import Iterator, Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    raise_error,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from weirline.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
)
from weirline.llm.corpus import split_batch, store, select_texts
from weirline.llm.tokenization import Encoder
from weirline.operators.lookup import join_lookup
from weirline.operators.ordered import with_running

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1

_MAX_BROADCAST_SLOTS = 500_000


class PackAssignment(NamedTuple):
    """Assigns chunks of one ``length``, from ``first_rank`` on, to ``offset`` in ``packs`` consecutive sequences."""

    length: int
    first_rank: int
    packs: int
    first_sequence: int
    offset: int


def plan_packs(
    histogram: Mapping[int, int], capacity: int = SEQUENCE_TOKENS
) -> list[PackAssignment]:
    """Assign lengths in descending order to the currently shortest packs, opening new packs when they do not fit."""
    plan: list[PackAssignment] = []
    pack_heap: list[tuple[int, int, int]] = []
    total_packs = 0
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            if not pack_heap or pack_heap[0][0] + length > capacity:
                n_new_packs = max((count - rank) // (capacity // length), 1)
                heapq.heappush(pack_heap, (0, total_packs, n_new_packs))
                total_packs += n_new_packs
            pack_length, first_sequence, n_packs = heapq.heappop(pack_heap)
            n_assigned = min(n_packs, count - rank)
            plan.append(
                PackAssignment(length, rank, n_assigned, first_sequence, pack_length)
            )
            heapq.heappush(
                pack_heap, (pack_length + length, first_sequence, n_assigned)
            )
            if n_assigned < n_packs:
                heapq.heappush(
                    pack_heap,
                    (pack_length, first_sequence + n_assigned, n_packs - n_assigned),
                )
            rank += n_assigned
    return plan


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the result into chunks of at most ``capacity`` tokens.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (encoded as little-endian uint32). Empty text
    produces one chunk containing only ``end_id``. The tokenizer file is read on the driver and sent to the tasks.
    """
    tokenizer_definition = Path(tokenizer_path).read_text(encoding="utf-8")

    def chunk_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_definition)
        for sub_batch in (
            sub_batch for batch in batches for sub_batch in split_batch(batch)
        ):
            encoded = encoder.encode(sub_batch["text"])
            ids = encoded.values.to_numpy()
            bounds = encoded.offsets.to_numpy().astype(np.int64)
            ids = np.insert(ids, bounds[1:], end_id).astype("<u4", copy=False)
            doc_tokens = np.diff(bounds) + 1
            n_chunks = -(-doc_tokens // capacity)
            rows = lengths_to_run_ids(n_chunks)
            starts = concat_ranges(np.zeros_like(n_chunks), n_chunks) * capacity
            lengths = np.minimum(doc_tokens[rows] - starts, capacity)
            columns = {
                "doc_id": sub_batch["doc_id"].take(rows),
                "start": starts,
                "length": lengths,
            }
            yield pa.record_batch(
                columns
                | {
                    "doc_tokens": doc_tokens[rows],
                    "ids": to_binary_array(ids, lengths_to_offsets(lengths)),
                }
            )

    return select_texts(docs).mapInArrow(
        chunk_documents,
        "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, ids BINARY",
    )


def assign_chunks_to_sequences(
    chunks_df: DataFrame, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` (contiguous from 0) and an ``offset`` in it, based on its ``length``.

    Chunks of equal length are ranked by a hash of all their columns, which makes the result deterministic and
    mixes adjacent documents. Duplicate chunks each get their own slot.
    """
    spark = chunks_df.sparkSession
    length = col("length").cast("long")
    validated_length = when(length.between(1, capacity), length).otherwise(
        raise_error(lit("a piece fits no sequence"))
    )
    chunk = struct("*")
    hashed_df = chunks_df.select(
        validated_length.alias("length"),
        xxhash64(chunk).alias("ticket"),
        chunk.alias("piece"),
    )
    # Duplicate chunks are interchangeable, so any tiebreaker works. It lets a large group be ranked across many tasks.
    stored_df = store(hashed_df.withColumn("row", monotonically_increasing_id()))
    plan = plan_packs(dict(stored_df.groupBy("length").count().collect()), capacity)
    columns = np.array(plan, np.int64).reshape(-1, len(PackAssignment._fields)).T
    slots_df = spark.createDataFrame(pa.table(list(columns), PackAssignment._fields))

    ranked_df = with_running(
        stored_df, ["length"], ["ticket", "row"], sums={"number": lit(1)}
    )
    if len(plan) <= _MAX_BROADCAST_SLOTS:
        candidates_df = ranked_df.join(broadcast(slots_df), "length")
    else:
        candidates_df = join_lookup(
            store(ranked_df), store(slots_df), ["length"], spread_by=["number"]
        )
    pack_index = col("number") - 1 - col("first_rank")
    sequence_id = col("first_sequence") + pack_index
    assigned_chunk = (
        col("piece")
        .withField("sequence_id", sequence_id)
        .withField("offset", col("offset"))
    )
    return (
        candidates_df.filter((pack_index >= 0) & (pack_index < col("packs")))
        .select(assigned_chunk.alias("piece"))
        .select("piece.*")
    )


def assemble_sequences(
    assigned_df: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with ``n_tokens``, chunk ``offsets`` and ``doc_ids``, and padded ``ids``.

    A sequence whose length is a power of two is not padded.
    """
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    sequences_df = assigned_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks
    )
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, token_ids: concat(acc, token_ids)
    )
    padded_length = (
        when(bit_count("n_tokens") == 1, col("n_tokens"))
        .otherwise(capacity)
        .cast("int")
    )
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        col("parts.offset").alias("offsets"),
        col("parts.doc_id").alias("doc_ids"),
        rpad(ids, 4 * padded_length, lit(pad_id.to_bytes(4, "little"))).alias("ids"),
    )
