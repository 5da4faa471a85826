"""Tests that inbox backlogs are streamed in size-limited micro-batches that preserve feed order."""

from __future__ import annotations

import math
import os

import pyarrow as pa
import pyarrow.parquet as pq

from kilohour.session import task_slots
from kilohour.sources.folders import Folder
from kilohour.streaming import inboxes


def make_recording_writer(batches):
    def record_batch(batch_df, label):
        batches.append(sorted(row.seq for row in batch_df.collect()))

    return lambda stream, root: inboxes.batch_writer(
        stream, root, "recording", record_batch
    )


def test_backlog_is_split_into_batches_only_if_files_are_ordered(
    spark, tmp_path, root, monkeypatch
):
    (tmp_path / "inbox").mkdir()
    for seq in range(4):
        file = tmp_path / "inbox" / f"{9 - seq}.parquet"
        pq.write_table(pa.table({"seq": [seq], "market_id": [1]}), file)
        os.utime(file, (0, file.stat().st_mtime - 100 + seq))
    bytes_per_slot_for_two_files = math.ceil(
        2.5 * file.stat().st_size / task_slots(spark)
    )
    monkeypatch.setattr(inboxes, "BATCH_BYTES_PER_SLOT", bytes_per_slot_for_two_files)

    def collect_batches(files_in_order):
        batches = []
        inbox = Folder(spark, str(tmp_path / "inbox"))
        stream = inboxes.read_inbox(inbox, "energy_feed", files_in_order)
        inboxes.run_available_now(
            spark, make_recording_writer(batches)(stream, root / str(files_in_order))
        )
        return batches

    assert collect_batches(True) == [[0, 1], [2, 3]]
    assert collect_batches(False) == [[0, 1, 2, 3]]
