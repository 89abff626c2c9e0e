import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    reference_fingerprint_groups,
    create_documents_df,
    generate_text,
    reference_simhash,
    read_stored_rows,
    write_corpus,
)
from tests.support import row_multiset, create_df
from weirline.llm.queries import near_duplicate_components
from weirline.llm.simhash import chain_masks, drop_near_duplicates, cluster_fingerprints


def test_near_duplicate_components_match_all_pairs_reference(spark, data_dir, tmp_path):
    rows = [*read_stored_rows(data_dir), *enumerate(EDGE_CASE_TEXTS * 2, -100)]
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text, *_ in rows}
    expected = []
    for group in reference_fingerprint_groups(fingerprints.values()):
        members = [doc_id for doc_id in fingerprints if fingerprints[doc_id] in group]
        expected += [
            (doc_id, f"{fingerprints[doc_id]:016x}", min(members)) for doc_id in members
        ]
    assert row_multiset(
        near_duplicate_components(spark, write_corpus(tmp_path, documents=rows))
    ) == row_multiset(expected)


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
@pytest.mark.parametrize("fixed", [0, 0x00FF_00FF_FFFF, -(1 << 9)])
def test_every_bit_difference_is_disjoint_from_at_least_one_mask(distance, fixed):
    free_bits = [1 << bit for bit in range(64) if not fixed >> bit & 1]
    differences = np.array(
        [sum(bits) for bits in combinations(free_bits, distance)], np.uint64
    ).view(np.int64)
    masks = np.array([mask for _, mask in chain_masks(distance, fixed)])
    assert (differences[:, None] & masks == 0).any(axis=1).all()
    assert (masks != fixed).all()


@pytest.mark.parametrize(("distance", "max_bucket"), [(3, 40), (5, 4096)])
def test_dense_clusters_stay_connected_even_when_buckets_are_split(
    spark, distance, max_bucket
):
    rng = random.Random(distance)
    fingerprints = {
        (
            centre
            ^ sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(2, 2 * distance))
            )
        )
        - 2**63
        for centre in [rng.getrandbits(64) for _ in range(2)]
        for _ in range(400)
    }
    expected = [
        (member, min(group))
        for group in reference_fingerprint_groups(fingerprints, distance)
        if len(group) > 1
        for member in group
    ]
    clusters_df = cluster_fingerprints(
        create_df(spark, zip(fingerprints), "fingerprint BIGINT"), distance, max_bucket
    )
    assert 100 < len(expected) < len(fingerprints)
    assert row_multiset(clusters_df) == row_multiset(expected)


def test_deduplication_keeps_exactly_one_row_per_cluster(spark):
    text = generate_text(1, 3000)
    other_text = generate_text(2, 50)
    null_id_text = generate_text(3, 50)
    rows = [
        (None, text),
        (9, f"{text} more"),
        (4, text.upper()),
        (4, text.upper()),
        (4, other_text),
        (7, None),
        (8, " "),
    ]
    docs_df = create_documents_df(
        spark, [*rows, (None, null_id_text), (None, null_id_text)]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert row_multiset(deduplicated_df, "doc_id", "text") == row_multiset(
        [(4, text.upper()), (4, other_text), (7, None), (None, null_id_text)]
    )


def test_skewed_bucket_join_matches_reference(spark, tiny_slices, no_broadcasts):
    rng = random.Random(0)
    fingerprints = {rng.getrandbits(20) << 40 for _ in range(60)}
    expected = [
        (member, min(group))
        for group in reference_fingerprint_groups(fingerprints)
        if len(group) > 1
        for member in group
    ]
    assert expected and row_multiset(
        cluster_fingerprints(create_df(spark, zip(fingerprints), "fingerprint BIGINT"))
    ) == row_multiset(expected)


def test_duplicate_rows_are_preaggregated_before_single_text_shuffle(
    spark, no_broadcasts
):
    rows = [(1, generate_text(1, 50)), (2, generate_text(2, 50))]
    deduplicated_df = drop_near_duplicates(
        create_documents_df(spark, rows[:1] * 50 + rows)
    )
    plan = deduplicated_df._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.index("SortMergeJoin")
        < plan.index("Exchange")
        < plan.index("partial_first")
    )
    assert plan.count("Exchange") == 2
    assert row_multiset(deduplicated_df, "doc_id", "text") == row_multiset(rows)
