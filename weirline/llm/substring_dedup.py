"""Substring deduplication using a compacted De Bruijn graph of the corpus.

Each window of ``k`` words is an edge from its first ``k - 1`` words to its last ``k - 1``, so a document is a
walk through the graph and a repeated passage is a path that occurs more than once.

1. Use *minimizers* to filter out text that cannot contain a repeated window (Roberts et al., 2004). Identical
   windows have the same minimizer, so there are no false negatives. The words of the remaining candidate
   segments (``stretches``) are numbered in corpus order; this global offset is a word's *address*.
2. Aggregate the segments' windows into edges and keep the edges that occur at least twice.
3. Self-join the edges to their successors to build maximal non-branching paths.
4. Look up the words of each path occurrence by address and group the occurrences by a digest of those words.
   Remove all but the first in each group. An edge hash collision therefore cannot cause a false removal.

Occurrences are only aggregated with count and min, so a passage can appear in any number of documents.
"""

import re
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    expr,
    struct,
    xxhash64,
)

from weirline.llm.arrays import (
    combine,
    distinct,
    merge_intervals,
    lengths_to_run_ids,
    sliding_reduce,
)
from weirline.llm.corpus import (
    Workspace,
    document_key,
    map_text_batches,
    split_batch,
    spread,
    store,
    total_text_bytes,
    select_texts,
    text_or_empty,
)
from weirline.llm.parcels import ShuffleLayout, Records, concat_records, select_records
from weirline.llm.words import Words
from weirline.operators.lookup import join_lookup
from weirline.operators.ordered import with_next, with_running
from weirline.session import get_shuffle_partitions

WINDOW_WORDS = 20

_MINIMIZER_WORDS = 8
_TEXT_BYTES_PER_BUCKET = 16 << 20
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
# A run of consecutive windows with the same minimizer. `shared` is set once the minimizer is seen in another run.
_RUN_FIELDS = {
    "minimizer": np.uint64,
    "owner": np.int64,
    "start": np.int32,
    "length": np.int32,
    "shared": np.bool_,
}
_WORD_AND_WHITESPACE = re.compile(rb"\S+\s*")


def _owner_key() -> Column:
    """Return the grouping key for candidate windows. Collisions add work but do not affect the result."""
    return coalesce("doc_id", xxhash64("text")).alias("owner")


def _collect_spans() -> Column:
    """Collect a text's distinct ``(start, length)`` spans. The array size is bounded by the text length."""
    return collect_set(struct("start", "length")).alias("spans")


def _flatten_spans(spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and end of every span."""
    start, length = (
        field.to_numpy().astype(np.int64) for field in spans.flatten().flatten()
    )
    return (
        lengths_to_run_ids(spans.value_lengths().fill_null(0).to_numpy()),
        start,
        start + length,
    )


def _minimizer_runs(batch: pa.RecordBatch, k: int) -> Records:
    """Compute the batch's runs. One representative run per minimizer keeps its key; the others are salted."""
    words = Words.of(batch["text"])
    width = min(_MINIMIZER_WORDS, k)
    ngram_hashes = sliding_reduce(combine, words.hashes(), width)
    window_starts = words.window_starts(k)
    sort_keys = ngram_hashes & ~_LOW_32_BITS_MASK | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    minimizer_positions = (
        sliding_reduce(np.minimum, sort_keys, k - width + 1)[window_starts]
        & _LOW_32_BITS_MASK
    ).astype(np.int64)
    run_starts = np.flatnonzero(np.diff(minimizer_positions, prepend=-1))
    rows = np.searchsorted(words.bounds, window_starts[run_starts], "right") - 1
    minimizers = ngram_hashes[minimizer_positions[run_starts]]
    owner = batch["owner"].to_numpy()[rows]

    representatives, group_ids = distinct(minimizers)
    salted = combine(combine(minimizers, run_starts), owner.view(np.uint64))
    salted[representatives] = minimizers[representatives]
    return {
        "minimizer": salted,
        "owner": owner,
        "start": window_starts[run_starts] - words.bounds[rows],
        "length": np.diff(run_starts, append=len(window_starts)),
        "shared": np.bincount(group_ids)[group_ids] > 1,
    }


def _find_shared_runs(_bucket: int, chunks: Iterator[Records]) -> Iterator[dict]:
    """Yield the runs whose minimizer repeats. Representatives already emitted are retained with length zero."""
    seen_runs = None
    for chunk in chunks:
        runs = concat_records(seen_runs, chunk)
        representatives, group_ids = distinct(runs["minimizer"])
        is_shared = runs["shared"] | (np.bincount(group_ids)[group_ids] > 1)
        yield select_records(
            {name: runs[name] for name in ("owner", "start", "length")},
            is_shared & (runs["length"] > 0),
        )
        seen_runs = select_records(
            runs | {"length": np.where(is_shared, 0, runs["length"])}, representatives
        )


def _find_candidate_windows(docs: DataFrame, k: int) -> DataFrame:
    """Return each ``owner`` with the ``spans`` of start positions of all its windows that may be duplicates."""
    n_buckets = max(
        total_text_bytes(docs) // _TEXT_BYTES_PER_BUCKET,
        4 * get_shuffle_partitions(docs.sparkSession),
    )
    layout = ShuffleLayout(_RUN_FIELDS, n_buckets)

    def pack_runs(batch: pa.RecordBatch) -> dict:
        runs = _minimizer_runs(batch, k)
        return layout.pack(runs["minimizer"], runs)

    packed_runs = map_text_batches(
        select_texts(docs).select(_owner_key(), "text"), pack_runs, layout.schema
    )
    runs = layout.per_bucket(
        packed_runs, _find_shared_runs, "owner BIGINT, start INT, length INT"
    )
    return runs.groupBy("owner").agg(_collect_spans())


def _extract_candidate_segments(
    docs: DataFrame, candidates: DataFrame, k: int
) -> DataFrame:
    """Return the document key, ``first_word``, ``n_words`` and single-spaced ``text`` of each candidate segment."""

    def extract_segments(batch: pa.RecordBatch) -> dict:
        words = Words.of(batch["text"])
        rows, starts, ends = _flatten_spans(batch["spans"])
        ends = np.minimum(ends, words.lengths[rows] - k + 1)
        in_bounds = starts < ends
        offsets = words.bounds[rows]
        starts, ends = merge_intervals(
            (offsets + starts)[in_bounds], (offsets + ends)[in_bounds]
        )
        rows, ends = np.searchsorted(words.bounds, starts, "right") - 1, ends + k - 1
        joined_text, byte_offsets = words.spelled()
        return {
            "doc_id": batch["doc_id"].take(rows),
            "text_hash": batch["text_hash"].take(rows),
            "first_word": starts - words.bounds[rows],
            "n_words": ends - starts,
            "text": pa.array(
                [
                    joined_text[start : end - 1]
                    for start, end in zip(byte_offsets[starts], byte_offsets[ends])
                ],
                pa.string(),
            ),
        }

    candidate_docs = (
        select_texts(docs)
        .select(_owner_key(), "doc_id", "text")
        .join(candidates, "owner")
    )
    schema = "doc_id BIGINT, text_hash BIGINT, first_word BIGINT, n_words BIGINT, text STRING"
    return map_text_batches(
        candidate_docs.withColumn("text_hash", document_key()["text_hash"]),
        extract_segments,
        schema,
    ).distinct()


def _add_segment_addresses(stretches: DataFrame) -> DataFrame:
    """Add ``stretch``, the address of each segment's first word."""
    order_by = ["doc_id", "text_hash", "first_word"]
    with_totals = with_running(
        stretches, [], order_by, sums={"stretch": col("n_words")}
    )
    return with_totals.withColumn("stretch", col("stretch") - col("n_words"))


def _walks(stretches: DataFrame, k: int) -> DataFrame:
    """Return each window's ``edge`` hash, ``stretch``, ``start`` and ``successor`` edge (0 at the end of a segment)."""

    def extract_edges(batch: pa.RecordBatch) -> dict:
        words = Words.of(batch["text"])
        window_starts = words.window_starts(k)
        rows = lengths_to_run_ids(words.lengths - k + 1)
        edges = sliding_reduce(combine, words.hashes(), k)[window_starts].view(np.int64)
        return {
            "edge": edges,
            "successor": np.where(np.diff(rows, append=-1) == 0, np.roll(edges, -1), 0),
            "stretch": batch["stretch"].to_numpy()[rows],
            "start": (window_starts - words.bounds[rows]).astype(np.int32),
        }

    return map_text_batches(
        stretches.select("stretch", "text"),
        extract_edges,
        "edge LONG, successor LONG, stretch LONG, start INT",
    )


def _find_repeated_edges(edge_occurrences: DataFrame) -> DataFrame:
    """Return each repeated ``edge`` with its count (``walked``), first ``address`` and ``successor``, if unique."""
    edges = edge_occurrences.groupBy("edge").agg(
        count("*").alias("walked"),
        expr("min(stretch + start) AS address"),
        expr(
            "if(min(successor) = max(successor), nullif(min(successor), 0), NULL) AS successor"
        ),
    )
    return edges.filter("walked > 1")


def _find_path_endpoints(edges: DataFrame) -> DataFrame:
    """Return the ``edge`` and ``address`` of the start and the end (``is_tail``) of each non-branching path.

    Two edges are linked if the first is always followed by the second and both have the same occurrence count.
    """
    successors = edges.filter("successor IS NOT NULL").selectExpr(
        "successor AS edge", "walked", "address AS tail"
    )
    nodes = edges.selectExpr("edge", "walked", "address AS head").join(
        successors, ["edge", "walked"], "full"
    )
    unmatched = nodes.filter("head IS NULL OR tail IS NULL")
    terminal_edges = edges.filter("successor IS NULL").selectExpr(
        "edge", "address", "true AS is_tail"
    )
    return unmatched.selectExpr(
        "edge", "coalesce(head, tail) AS address", "head IS NULL AS is_tail"
    ).union(terminal_edges)


def _build_paths(endpoints: DataFrame) -> DataFrame:
    """Return each path's first ``edge`` and its ``length`` in edges.

    A path's first occurrence is contiguous, so its endpoints are adjacent when sorted by address.
    """
    heads = with_next(endpoints, [], ["address"], ["address", "is_tail"]).filter(
        "NOT is_tail"
    )
    return heads.selectExpr("edge", "int(next.address - address + 1) AS length")


def _digest_path_walks(
    path_occurrences: DataFrame, stretches: DataFrame, k: int
) -> DataFrame:
    """Return each path occurrence as a word span in its document, with its ``address`` and content ``digest``."""

    def digest_spans(batch: pa.RecordBatch) -> dict:
        words = Words.of(batch["text"])
        joined_text, byte_offsets = words.spelled()
        rows, starts, ends = _flatten_spans(batch["spans"])
        ends, offsets = ends + k - 1, words.bounds[rows]
        byte_ranges = zip(
            byte_offsets[offsets + starts].tolist(),
            byte_offsets[offsets + ends].tolist(),
        )
        digests = [
            blake2b(joined_text[start : end - 1], digest_size=16).digest()
            for start, end in byte_ranges
        ]
        return {
            "digest": pa.array(digests, pa.binary()),
            "address": batch["stretch"].to_numpy()[rows] + starts,
            "doc_id": batch["doc_id"].take(rows),
            "text_hash": batch["text_hash"].take(rows),
            "start": batch["first_word"].to_numpy()[rows] + starts,
            "length": ends - starts,
        }

    segments_with_spans = stretches.join(
        path_occurrences.groupBy("stretch").agg(_collect_spans()), "stretch"
    )
    schema = "digest BINARY, address BIGINT, doc_id BIGINT, text_hash BIGINT, start BIGINT, length BIGINT"
    return map_text_batches(segments_with_spans, digest_spans, schema)


def find_repeated_spans(docs: DataFrame, k: int = WINDOW_WORDS) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the word ``spans`` whose windows all have an earlier occurrence.

    Spans are ``(start, length)`` structs and may overlap. Documents with no repeated spans are omitted.
    """
    if k < 1:
        raise ValueError("a window needs at least one word")
    with Workspace() as workspace:
        with Workspace() as prefilter_workspace:
            candidates = prefilter_workspace.store(_find_candidate_windows(docs, k))
            stretches = workspace.store(
                _add_segment_addresses(
                    prefilter_workspace.store(
                        _extract_candidate_segments(docs, candidates, k)
                    )
                )
            )
        edge_occurrences = _walks(stretches, k)
        with Workspace() as graph_workspace:
            paths = workspace.store(
                _build_paths(
                    graph_workspace.store(
                        _find_path_endpoints(
                            graph_workspace.store(
                                _find_repeated_edges(edge_occurrences)
                            )
                        )
                    )
                )
            )
        path_occurrences = join_lookup(
            edge_occurrences, paths, ["edge"], spread_by=["stretch", "start"]
        )
        hashed_spans = workspace.store(
            _digest_path_walks(path_occurrences, stretches, k)
        )
        first_occurrences = hashed_spans.groupBy("digest").agg(
            F.min("address").alias("address")
        )
        duplicates = hashed_spans.join(first_occurrences, "address", "left_anti")
        return store(duplicates.groupBy("doc_id", "text_hash").agg(_collect_spans()))


def _remove_spans(text: bytes, spans: pa.ListArray) -> tuple[bytes, int]:
    """Remove the words in ``spans`` and their trailing whitespace. Return the new text and removed word count."""
    starts, ends = merge_intervals(*_flatten_spans(spans)[1:])
    words = _WORD_AND_WHITESPACE.findall(text)
    remaining_parts = (
        b"".join(words[start:end])
        for start, end in zip([0, *ends], [*starts, len(words)])
    )
    return b"".join(remaining_parts).rstrip(), int((ends - starts).sum())


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for sub_batch in (
        sub_batch for batch in batches for sub_batch in split_batch(batch)
    ):
        texts = sub_batch["text"].cast(pa.binary()).to_pylist()
        n_removed = np.zeros(len(sub_batch), np.int64)
        for row in np.flatnonzero(sub_batch["spans"].is_valid()):
            texts[row], n_removed[row] = _remove_spans(
                texts[row], sub_batch["spans"].slice(row, 1)
            )
        columns = [
            sub_batch["document"],
            pa.array(texts, pa.string()),
            Words.of(sub_batch["text"]).lengths,
            n_removed,
        ]
        yield pa.record_batch(columns, ["document", "text", "n_words", "n_removed"])


def remove_repeated_substrings(docs: DataFrame, k: int = WINDOW_WORDS) -> DataFrame:
    """Remove every word covered by a window of ``k`` words that has an earlier occurrence.

    Earlier means in a document with a smaller id, or at a lower offset in the same document. Windows are matched
    against the original input. Each output row has ``document`` (a struct of all input columns except the text),
    the remaining ``text`` with its formatting preserved, ``n_words`` and ``n_removed``.

    Rows with the same id and text count as one document and get the same result. Different texts with the same id
    are ordered by hash, and null ids sort first. A null text has no words and is returned as an empty string.
    """
    spans = find_repeated_spans(docs, k).select(
        struct("doc_id", "text_hash").alias("identity"), "spans"
    )
    document = struct("*").dropFields("text").alias("document")
    keyed_docs = spread(docs).select(
        document_key().alias("identity"), document, text_or_empty().alias("text")
    )
    docs_with_spans = keyed_docs.join(spans, "identity", "left").drop("identity")
    return docs_with_spans.mapInArrow(
        _remove_spans_from_batches,
        docs_with_spans.selectExpr(
            "document", "text", "0L AS n_words", "0L AS n_removed"
        ).schema,
    )
