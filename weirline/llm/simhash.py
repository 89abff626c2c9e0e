"""Near-duplicate clustering using SimHash with pigeonring filtering (Qin and Xiao, 2018).

The 64 bits are split into a ring of ``d + 1`` segments. If two fingerprints differ in at most ``d`` bits, there is
a start segment from which every chain of ``l`` consecutive segments has at most ``l * d / (d + 1)`` differing bits,
which rounds down to ``l - 1``. The first three segments of that chain form the bucket keys. Within a bucket, the
chain is extended one segment at a time, and only pairs within every threshold get the full Hamming distance check.

Fingerprints are deduplicated before the search. Oversized buckets are split by applying the same principle to the
bits outside their key, with no loss of recall. Tasks emit a spanning forest instead of every matching edge.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    inline,
    isnull,
    lit,
    struct,
    zeroifnull,
)
from xxhash import xxh64_intdigest

from weirline.llm.arrays import distinct, lengths_to_run_ids, concat_ranges
from weirline.llm.corpus import (
    Workspace,
    document_key,
    map_text_batches,
    store,
    select_texts,
)
from weirline.llm.words import Words
from weirline.operators.graph import connected_components
from weirline.operators.lookup import join_lookup

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
MAX_BUCKET = 4096

_SEED = 42
_KEYED_LINKS = 3
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)
_BUCKET_KEYS = ["start", "mask", "key"]


def _simhash_batch(lowercase_texts: pa.Array, width: int) -> np.ndarray:
    words = Words.of(lowercase_texts)
    shingle_counts = np.where(
        words.lengths > 0, np.maximum(words.lengths - width + 1, 1), 0
    )
    starts = concat_ranges(words.bounds[:-1], shingle_counts)
    row_ids = lengths_to_run_ids(shingle_counts)
    text_bytes, offsets = words.spelled()
    spans = zip(
        offsets[starts].tolist(),
        (offsets[np.minimum(starts + width, words.bounds[row_ids + 1])] - 1).tolist(),
    )
    hashes = np.array(
        [xxh64_intdigest(text_bytes[start:end], _SEED) for start, end in spans], "<u8"
    )

    votes = [
        np.bincount(row_ids * 256 + byte, minlength=256 * len(shingle_counts)).reshape(
            -1, 256
        )
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(
            2 * np.hstack(votes) > shingle_counts[:, None], axis=1, bitorder="little"
        )
        .view("<i8")
        .ravel()
    )


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and a 64-bit ``fingerprint``, the bitwise majority of the XXH64 shingle hashes.

    ASCII letters are lowercased. A text shorter than ``shingle_words`` is treated as a single shingle, and a text
    with no words has fingerprint zero.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> dict:
        fingerprints = _simhash_batch(pc.ascii_lower(batch["text"]), shingle_words)
        return {
            "doc_id": batch["doc_id"],
            "text_hash": batch["text_hash"],
            "fingerprint": fingerprints,
        }

    texts = select_texts(docs, document_key()["text_hash"].alias("text_hash"))
    return map_text_batches(
        texts,
        fingerprint_batch,
        "doc_id BIGINT, text_hash BIGINT, fingerprint BIGINT",
        limit=1 << 20,
    )


def _bit_mask(bits: np.ndarray) -> int:
    """Return a signed 64-bit mask with the given bit positions set."""
    return int(np.bitwise_or.reduce(np.int64(1) << bits, initial=0))


def _ring_segments(
    max_distance: int, start: int, fixed_mask: int = 0
) -> list[np.ndarray]:
    """Split the bits outside ``fixed_mask`` into ring segments, rotated to begin at segment ``start``."""
    segments = np.array_split(
        np.array([bit for bit in range(64) if not fixed_mask >> bit & 1]),
        max_distance + 1,
    )
    return segments[start:] + segments[:start]


def chain_masks(max_distance: int, fixed_mask: int = 0) -> Iterator[tuple[int, int]]:
    """Yield ``(start, mask)`` pairs such that near-duplicates matching on ``fixed_mask`` match on at least one mask.

    A chain's first segment must match exactly. Each later segment allows one more differing bit, which affects at
    most one half-segment. One mask is generated for each valid combination of mismatched halves.
    """
    for start in range(max_distance + 1):
        first, *rest = _ring_segments(max_distance, start, fixed_mask)[:_KEYED_LINKS]
        halves = [half for segment in rest for half in np.array_split(segment, 2)]
        for mismatched in combinations(range(len(halves)), len(rest)):
            if all(
                half // 2 >= prior_mismatches
                for prior_mismatches, half in enumerate(mismatched)
            ):
                matching_halves = [
                    half for i, half in enumerate(halves) if i not in mismatched
                ]
                yield start, fixed_mask | _bit_mask(
                    np.concatenate([first, *matching_halves])
                )


def _build_candidate_buckets(
    fingerprints: DataFrame,
    max_distance: int,
    max_bucket_size: int,
    workspace: Workspace,
) -> DataFrame:
    """Return ``start`` and ``members`` for each bucket of 2 to ``max_bucket_size`` fingerprints, splitting larger ones."""
    spark = fingerprints.sparkSession
    mask_structs = [
        struct(lit(start), lit(mask).cast("long"))
        for start, mask in chain_masks(max_distance)
    ]
    entries = fingerprints.select(
        "fingerprint", inline(array(*mask_structs)).alias("start", "mask")
    )
    buckets = None
    while True:
        keyed = entries.withColumn("key", expr("fingerprint & mask"))
        sizes = workspace.store(
            keyed.groupBy(*_BUCKET_KEYS).count().filter("count > 1")
        )
        members = workspace.store(
            join_lookup(keyed, sizes, _BUCKET_KEYS, spread_by=["fingerprint"])
        )
        within_limit = col("count") <= max_bucket_size
        small_buckets = (
            members.filter(within_limit)
            .groupBy(*_BUCKET_KEYS)
            .agg(collect_list("fingerprint").alias("members"))
        )
        buckets = buckets.union(small_buckets) if buckets else small_buckets
        masks_to_refine = [
            mask
            for (mask,) in sizes.filter(~within_limit)
            .select("mask")
            .distinct()
            .collect()
        ]
        if not masks_to_refine:
            return buckets.select("start", "members")
        # The number of masks is bounded by max_distance alone, regardless of data size.
        refined_masks = {
            (mask, refined)
            for mask in masks_to_refine
            for _, refined in chain_masks(max_distance, mask)
        }
        rebucketed = members.filter(~within_limit).join(
            broadcast(spark.createDataFrame(refined_masks, "mask LONG, finer LONG")),
            "mask",
        )
        entries = rebucketed.selectExpr(
            "fingerprint", "start", "finer AS mask"
        ).distinct()


def _union_trees(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the union-find trees of each pair in place, with full path compression."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _spanning_forest(buckets: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Return a spanning forest of the near-duplicate pairs in ``buckets``, emitting at most one edge per fingerprint."""
    rings = [_ring_segments(max_distance, start) for start in range(max_distance + 1)]
    prefix_masks = np.array(
        [
            [_bit_mask(np.concatenate(ring[: i + 1])) for ring in rings]
            for i in range(len(rings))
        ]
    )
    sizes = buckets["members"].value_lengths().to_numpy()
    fingerprints = buckets["members"].flatten().to_numpy()
    starts = np.repeat(buckets["start"].to_numpy(), sizes)
    bucket_ends = np.repeat(np.cumsum(sizes), sizes)
    first_indices, nodes = distinct(fingerprints)
    roots = np.arange(len(first_indices))
    active = np.arange(len(fingerprints))
    for offset in range(1, sizes.max(initial=0)):
        left = active = active[active + offset < bucket_ends[active]]
        diff_bits = fingerprints[left] ^ fingerprints[left + offset]
        # The last chain covers the whole ring, so the final iteration is the full Hamming distance check.
        for threshold in range(1, max_distance + 1):
            is_candidate = (
                np.bitwise_count(
                    (diff_bits & prefix_masks[threshold, starts[left]]).view(np.uint64)
                )
                <= threshold
            )
            left = left[is_candidate]
            diff_bits = diff_bits[is_candidate]
        _union_trees(roots, nodes[left], nodes[left + offset])
    children = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.record_batch(
        {
            "src": fingerprints[first_indices[children]],
            "dst": fingerprints[first_indices[roots[children]]],
        }
    )


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET,
) -> DataFrame:
    """Return each ``fingerprint`` within ``max_distance`` bits of another, along with its ``group``.

    ``group`` is the smallest fingerprint in the connected component.
    """
    if not 0 <= max_distance < 32 or max_bucket_size < 2**max_distance:
        raise ValueError(
            "need a distance from 0 to 31, and buckets of at least 2 ** distance fingerprints"
        )

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_spanning_forest(batch, max_distance) for batch in batches)

    with Workspace() as workspace:
        buckets = _build_candidate_buckets(
            workspace.store(fingerprints.select("fingerprint").distinct()),
            max_distance,
            max_bucket_size,
            workspace,
        )
        components = connected_components(
            buckets.mapInArrow(build_edges, "src BIGINT, dst BIGINT")
        )
        return store(components.selectExpr("node AS fingerprint", "component AS group"))


def _assign_clusters(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprints = store(compute_fingerprints(docs, shingle_words))
    clusters = cluster_fingerprints(fingerprints, max_distance)
    clustered = join_lookup(
        fingerprints, clusters, ["fingerprint"], "left", spread_by=["doc_id"]
    )
    return store(clustered.withColumn("group", coalesce("group", "fingerprint")))


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in the near-duplicate component.

    Matching uses only the text, so rows that share an id may be in different components. ``component_id`` is
    null only if every id in the component is null.
    """
    clustered = _assign_clusters(docs, shingle_words, max_distance)
    component_ids = store(
        clustered.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    )
    return join_lookup(
        clustered, component_ids, ["group"], spread_by=["doc_id"]
    ).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per component: the smallest id (nulls last), breaking ties by smallest text hash."""
    sort_keys = [
        isnull("doc_id").alias("unnamed"),
        zeroifnull("doc_id").alias("number"),
        "text_hash",
    ]
    first_per_cluster = (
        _assign_clusters(docs, shingle_words, max_distance)
        .groupBy("group")
        .agg(F.min(struct(*sort_keys)).alias("first"))
    )
    canonical_keys = store(first_per_cluster.select("first.*"))
    keyed_docs = docs.select(
        document_key().alias("identity"), struct("*").alias("document")
    ).select("identity.*", "document")
    # Duplicates are combined map-side. The join reuses that shuffle only if the join keys are plain columns.
    deduplicated = keyed_docs.select(*sort_keys, "document").dropDuplicates(
        canonical_keys.columns
    )
    return deduplicated.join(
        canonical_keys, canonical_keys.columns, "left_semi"
    ).select("document.*")
