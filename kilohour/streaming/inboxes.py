"""Streaming sources and micro-batch processing helpers.

An inbox is a folder into which a producer moves completed Parquet files. The functions that build
a stream's writer leave the trigger to the caller, so the same code can run continuously or process
the available data and stop.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Callable, Sequence
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, percentile_approx, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kilohour.functions.clock import epoch_micros
from kilohour.functions.values import sum_of
from kilohour.schema import INPUT_SCHEMAS, MARKET, TIME
from kilohour.session import (
    materialize_temporarily,
    override_conf,
    run_for_each,
    task_slots,
)
from kilohour.sources.folders import Folder, VersionedFolder
from kilohour.sources.inputs import read_input

REPLAY_DELIVERIES = 3
BATCH_BYTES_PER_SLOT = 256 << 20
DELIVERY_ROWS_PER_SLOT = 1 << 22

# The price streams never expire their state, so it belongs on disk rather than on the heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class InputChangedError(ValueError):
    """Raised when an input is inconsistent with the data a stream has already consumed."""


def read_inbox(
    inbox: Folder, input_name: str, files_in_order: bool = False
) -> DataFrame:
    """Stream an input table's files from an inbox, with the table's declared schema.

    Batches are limited in size. For a feed, the limit could split one delivery across batches and
    break `seq` order. Feeds are therefore limited only with `files_in_order`, the producer's
    guarantee that a file with later rows always has a later modification time.
    """
    schema = INPUT_SCHEMAS[input_name]
    reader = inbox.spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_in_order or "seq" not in schema.names:
        reader = reader.option(
            "maxBytesPerTrigger", BATCH_BYTES_PER_SLOT * task_slots(inbox.spark)
        )
    return reader.parquet(inbox.path)


def batch_writer(
    stream_df: DataFrame,
    root: Folder,
    name: str,
    handler: Callable[[DataFrame, str], None],
) -> DataStreamWriter:
    """Build a writer that passes each batch and its label to `handler`, checkpointing under `root`.

    On restart, Spark retries the unfinished batch with the same label. Tables ignore labels they
    have already committed, so every batch takes effect exactly once.
    """
    return stream_df.writeStream.foreachBatch(
        lambda rows, batch_id: handler(rows, f"{name}-{batch_id}")
    ).option("checkpointLocation", (root / "checkpoints" / name).path)


def update_writer(
    aggregated_df: DataFrame,
    root: Folder,
    name: str,
    handler: Callable[[DataFrame, str], None],
) -> DataStreamWriter:
    """Build a `batch_writer` for a streaming aggregation. Each batch holds the updated groups.

    The aggregation's state advances only when a batch is computed, so each batch is materialized
    exactly once, whether `handler` then reads it several times or, after a restart, not at all.
    """

    def materialize_and_process(batch_df: DataFrame, label: str) -> None:
        with materialize_temporarily(batch_df) as updated_df:
            handler(updated_df, label)

    return batch_writer(aggregated_df, root, name, materialize_and_process).outputMode(
        "update"
    )


def batch_number(label: str) -> int:
    return int(label.rpartition("-")[2])


def start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start or resume a stream with the RocksDB state store, regardless of session config."""
    # Every shuffle partition gets a state store that commits in every batch, even when empty.
    shuffle_conf = {"spark.sql.shuffle.partitions": str(task_slots(spark))}
    with override_conf(spark, _ROCKSDB_STATE_STORE_CONF | shuffle_conf):
        return writer.start()


def run_available_now(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Resume a stream from its checkpoint, process all available data, and stop."""
    query = start(spark, writer.trigger(availableNow=True))
    try:
        query.awaitTermination()
    finally:
        query.stop()


def replay(
    data_dir: str,
    input_names: Sequence[str],
    root: Folder,
    build_writer: Callable[..., DataStreamWriter],
    num_deliveries: int = REPLAY_DELIVERIES,
) -> None:
    """Replay stored input tables through a stream in arrival order, e.g. for a backfill.

    `build_writer` receives one stream per input, followed by `root`. Each input is split into
    `num_deliveries` deliveries, or more if needed to fit the cluster's capacity. The stream stops
    after each delivery and resumes for the next. An interrupted replay continues where it left
    off, and a later one delivers only new rows. Raises `InputChangedError` if earlier rows changed.
    """
    folders = [root / "replay" / name for name in input_names]

    def prepare_deliveries(folder: Folder) -> list[str]:
        """Stage new rows and return the folder's pending deliveries, oldest first."""
        (folder / "inbox").create()
        _stage_new_rows(
            read_input(root.spark, data_dir, folder.name), folder, num_deliveries
        )
        return [
            f"{outbox.folder.name}/{delivery.name}"
            for outbox in VersionedFolder(folder).live()
            for delivery in sorted(
                outbox.folder.subfolders(), key=lambda subfolder: len(subfolder.name)
            )
        ]

    pending_deliveries = run_for_each(root.spark, prepare_deliveries, folders)
    streams = [read_inbox(folder / "inbox", folder.name) for folder in folders]
    writer = build_writer(*streams, root)
    if any((folder / "inbox").subfolders() for folder in folders):
        run_available_now(root.spark, writer)
    for delivery_names in zip_longest(*pending_deliveries):
        for folder, name in zip(folders, delivery_names):
            if name:
                folder.rename_child(name, "inbox/" + re.sub(r"\W", "_", name))
        run_available_now(root.spark, writer)


def require_unchanged(rows: DataFrame, checksum_dir: Folder) -> None:
    """Store a checksum of a stream's initial rows, and raise if it differs on a later run."""
    checksum = list(
        rows.agg(count("*"), F.sum(F.hash(*rows.columns).cast("long"))).first()
    )
    if not (checksum_dir / "checksum.json").exists():
        checksum_dir.write_file("checksum.json", json.dumps(checksum).encode())
    elif json.loads(checksum_dir.read_file("checksum.json")) != checksum:
        raise InputChangedError(
            f"{checksum_dir.name} has changed. Start again in a new output folder."
        )


def _stage_new_rows(rows: DataFrame, folder: Folder, num_deliveries: int) -> None:
    """Write the rows not staged by an earlier run as deliveries of roughly equal size."""
    outboxes = VersionedFolder(folder)
    if not outboxes.live():
        _split_into_deliveries(rows, outboxes, num_deliveries)
        return
    paths = [
        (folder / "inbox").path,
        *(outbox.folder.path for outbox in outboxes.live()),
    ]
    staged_df = folder.spark.read.schema(rows.schema).parquet(
        *paths, recursiveFileLookup=True
    )
    with materialize_temporarily(rows.exceptAll(staged_df)) as new_df:
        if staged_df.count() + new_df.count() != rows.count() or _has_out_of_order_rows(
            new_df, staged_df
        ):
            raise InputChangedError(
                f"Rows of {folder.name} have changed. Start in a new output folder."
            )
        if not new_df.isEmpty():
            _split_into_deliveries(new_df, outboxes, num_deliveries)


def _has_out_of_order_rows(new_df: DataFrame, staged_df: DataFrame) -> bool:
    """Return whether any new row has a `seq` below the maximum already staged for its market."""
    if "seq" not in new_df.columns:
        return False
    min_seq_df = new_df.groupBy(MARKET).agg(F.min("seq").alias("start"))
    max_seq_df = staged_df.groupBy(MARKET).agg(F.max("seq").alias("end"))
    return (
        not min_seq_df.join(max_seq_df, MARKET)
        .where(col("start") < col("end"))
        .isEmpty()
    )


def _split_into_deliveries(
    rows: DataFrame, outboxes: VersionedFolder, num_deliveries: int
) -> None:
    arrival_order = _arrival_order(rows)
    max_rows = DELIVERY_ROWS_PER_SLOT * task_slots(rows.sparkSession)
    num_deliveries = max(num_deliveries, math.ceil(rows.count() / max_rows))
    quantiles = [i / num_deliveries for i in range(1, num_deliveries + 1)]
    (upper_bounds,) = rows.agg(
        percentile_approx(arrival_order, quantiles, max(100, 20 * num_deliveries))
    ).first()
    with outboxes.publish("outbox") as outbox:
        if upper_bounds is None:
            rows.write.parquet((outbox / "delivery=0").path)
        else:
            exceeds_bound = (
                when(arrival_order > bound, 1).otherwise(0)
                for bound in upper_bounds[:-1]
            )
            deliveries_df = rows.withColumn(
                "delivery", sum_of([lit(0), *exceeds_bound])
            )
            deliveries_df.write.partitionBy("delivery").parquet(outbox.path)


def _arrival_order(rows: DataFrame) -> Column:
    for name in ("seq", "file_id", "update_id"):
        if name in rows.columns:
            return col(name)
    return epoch_micros(col(TIME))
