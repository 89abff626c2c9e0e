from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, write_corpus
from tests.support import row_multiset
from weirline.llm.queries import shard_contents
from weirline.llm.sharding import shuffle_into_shards, write_shards


def assert_balanced_and_contiguous(rows, n_shards):
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(n_shards)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert sum(map(len, slots_by_shard)) == len(rows)
    assert max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1


@pytest.mark.parametrize(
    "texts",
    [EDGE_CASE_TEXTS * 9, EDGE_CASE_TEXTS[:3]],
    ids=["many", "fewer than shards"],
)
def test_shard_files_contain_every_document(spark, tmp_path, texts):
    rows = shard_contents(
        spark, write_corpus(tmp_path, documents=enumerate(texts))
    ).collect()
    encoded_texts = [(text or "").encode() for text in texts]
    expected = [
        (doc_id, len(text) + 1, crc32(text), "rows", None)
        for doc_id, text in enumerate(encoded_texts)
    ]
    assert row_multiset((*row[:4], row.grown_shard) for row in rows) == row_multiset(
        expected
    )
    assert_balanced_and_contiguous(rows, 8)


def test_write_shards_preserves_duplicates_and_columns_and_refuses_overwrite(
    spark, tmp_path
):
    docs_df = create_documents_df(
        spark, [(None, "same")] * 30 + [(i // 2, "text") for i in range(100)]
    )
    rows = write_shards(docs_df, str(tmp_path / "shards"), shards=3).collect()
    assert row_multiset(row.document for row in rows) == row_multiset(docs_df)
    assert_balanced_and_contiguous(rows, 3)
    for file in tmp_path.glob("shards/shard=*/*.parquet"):
        assert (np.diff(pq.read_table(file)["slot"]) > 0).all()
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(docs_df, str(tmp_path / "shards"))


def test_shuffle_order_is_random_and_depends_on_seed_not_partitioning(spark):
    docs_df = create_documents_df(spark, [(i, "all the same") for i in range(4000)])

    def get_shuffled_ids(df, seed):
        sharded_df = shuffle_into_shards(df, seed=seed, bucket_bytes=2000).select(
            "shard", "slot", "document.doc_id"
        )
        return np.array(sorted(sharded_df.collect()))[:, 2]

    shuffled_ids = get_shuffled_ids(docs_df, seed=1)
    assert (get_shuffled_ids(docs_df.repartition(7), seed=1) == shuffled_ids).all()
    for other_order in (
        np.arange(4000),
        np.roll(shuffled_ids, 1),
        get_shuffled_ids(docs_df, seed=-2),
    ):
        assert abs(np.corrcoef(shuffled_ids, other_order)[0, 1]) < 0.06


def test_heavily_duplicated_row_is_distributed_evenly_across_shards(spark, tiny_slices):
    docs_df = create_documents_df(
        spark, [(None, "same")] * 800 + [(i, "text") for i in range(1600)]
    )
    rows = (
        shuffle_into_shards(docs_df)
        .select("shard", "slot", "document.doc_id")
        .collect()
    )
    assert_balanced_and_contiguous(rows, 8)
    duplicates_per_shard = np.bincount(
        [row.shard for row in rows if row.doc_id is None], minlength=8
    )
    assert duplicates_per_shard.sum() == 800
    assert 60 < duplicates_per_shard.min() and duplicates_per_shard.max() < 140
