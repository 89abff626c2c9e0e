import os
from datetime import UTC, datetime, timedelta
from itertools import pairwise

import pytest

from tests.support import at, row_multiset, create_df
from weirline.session import default_settings
from weirline.sinks.tables import BatchTable
from weirline.sources.lines import ingest_text_job
from weirline.sources.replay import Replay
from weirline.streaming.job import StreamJob


def test_text_lines_are_ingested_once_in_file_order_across_restart(
    spark, tmp_path, folders, tiny_slices
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    # Synthetic lines with characters that other readers would treat as a line terminator or byte order mark (BOM).
    files = {
        "z": ["a\r", "", "b\rc", "名\x85\u2028"],
        "y": [f"\ufeff{n}" for n in range(300)],
        "x": ["\ufeff", "a\r"],
    }
    mtimes = {"z": 1e9, "y": 1e9 + 1, "x": 1e9 - 1e8}
    started_at = datetime.now(UTC).replace(tzinfo=None) - timedelta(seconds=1)

    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        for name, lines in files.items():
            (input_dir / name).write_bytes(
                "".join(f"{line}\n" for line in lines).encode()
            )
            os.utime(input_dir / name, (mtimes[name], mtimes[name]))
            if name != "z":
                job = ingest_text_job(spark, str(input_dir), folders)
                job.catch_up()

    stored_rows = job.result().orderBy("seq").collect()
    assert [(row.seq, row.value) for row in stored_rows] == list(
        enumerate(sum(files.values(), []), 1)
    )
    assert (
        started_at
        < stored_rows[0].ts
        == stored_rows[-3].ts
        < stored_rows[-1].ts
        < datetime.now(UTC).replace(tzinfo=None)
    )


@pytest.mark.parametrize(
    ("seconds", "batches"),
    [([n * 7 % 50 for n in range(100)], 5), ([3] * 10, 1), ([], 0)],
)
def test_replay_delivers_every_row_once_in_timestamp_order(
    spark, folders, seconds, batches
):
    rows = [(seq, at(second), "x") for seq, second in enumerate(seconds)]
    replay = Replay(create_df(spark, rows, "text_lines"), deliveries=5)
    table = BatchTable(spark, folders.output)
    assert row_multiset(
        replay.through(StreamJob(replay.stream, table.append, table.read, folders))
    ) == row_multiset(rows)

    batch_assignments = (
        table.read_numbered()
        .select("ts", "batch")
        .distinct()
        .orderBy("batch", "ts")
        .collect()
    )
    assert len({row.batch for row in batch_assignments}) == batches
    assert all(row.ts < next_row.ts for row, next_row in pairwise(batch_assignments))
