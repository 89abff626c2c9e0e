from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from tests.support import row_multiset, create_df
from weirline.folders import materialize, get_checkpoint_root
from weirline.sinks.tables import BatchTable, KeyedTable, SnapshotTable

TOTALS_SCHEMA = "key STRING, total BIGINT, peak BIGINT"


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path))
    for batch_id, df in [
        (0, spark.range(2)),
        (1, spark.range(0)),
        (0, spark.range(9)),
        (10, spark.range(1)),
    ]:
        table.append(df, batch_id)
    assert table.batch_ids() == [0, 1, 10]
    assert row_multiset(BatchTable(spark, str(tmp_path)).read()) == row_multiset(
        [(0,), (1,), (0,)]
    )


def test_failed_write_leaves_no_files(spark, tmp_path):
    with pytest.raises(PySparkException):
        BatchTable(spark, str(tmp_path)).append(
            spark.range(8).selectExpr("if(id < 7, id, raise_error('x')) AS id"), 0
        )
    assert not list(tmp_path.iterdir())


def test_replace_prunes_only_snapshots_from_same_writer(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path)).replace(spark.range(100))
    table = SnapshotTable(spark, str(tmp_path))
    for size in (1, 2, 3, 4):
        table.replace(spark.range(size))
    assert table.read().count() == 4
    assert table.versions() == [0, 3, 4]


def test_upsert_handles_nulls_and_replayed_batches_across_snapshots(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], snapshot_every=2)
    expected = {}
    batches = [
        [("a", 1, 1), (None, 2, 2)],
        [("b", 3, 3)],
        [("a", None, 4)],
        [],
        [(None, 5, None), ("c", 6, 6)],
    ]
    for batch_id, rows in enumerate(batches):
        table.upsert(create_df(spark, rows, TOTALS_SCHEMA), batch_id)
        table.upsert(create_df(spark, batches[0], TOTALS_SCHEMA), 0)
        expected.update({row[0]: row for row in rows})
        assert row_multiset(table.read()) == row_multiset(expected.values())
    assert table.batch_ids() == [0, 1, 2, 3, 4]
    assert not list((tmp_path / "changes" / "batch=0").iterdir())


def test_upsert_rejects_out_of_order_batch(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.upsert(spark.range(1), 5)
    with pytest.raises(ValueError, match="after batch 5"):
        table.upsert(spark.range(1), 4)


def test_merge_aggregates_each_batch_exactly_once(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], snapshot_every=2)
    first = [("a", 1, 1), (None, None, None), ("b", 7, 7), ("c", None, None)]
    second = [("a", 2, 0), (None, 3, 3), ("b", None, None), ("c", None, None)]
    for batch_id, rows in [(0, first), (1, second), (1, second)]:
        table.merge(
            create_df(spark, rows, TOTALS_SCHEMA),
            batch_id,
            sums=["total"],
            maxima=["peak"],
        )
    table.merge(
        create_df(spark, [("a", 4, 9)], TOTALS_SCHEMA),
        2,
        sums=["total"],
        maxima=["peak"],
        touching=col("key") == "a",
    )
    assert row_multiset(table.read()) == row_multiset(
        [("a", 7, 9), (None, 3, 3), ("b", 7, 7), ("c", None, None)]
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    files = materialize(spark.range(3)).inputFiles()
    assert files
    assert all(file.startswith(checkpoint_uri) for file in files)


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))
