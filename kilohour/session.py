"""Spark session setup and helpers for scratch storage, checkpointing and concurrent jobs."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from threading import Lock
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kilohour.sources.folders import Folder

Item = TypeVar("Item")
Result = TypeVar("Result")

_CONF_OVERRIDE_LOCK = Lock()
_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    # Price data compresses so well that a 1 MB partition (the default) takes seconds to process.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Call-site capture makes building expressions over dozens of measures several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single micro-batch generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project defaults. Jobs also run in any other session."""
    builder = SparkSession.builder.appName("kilohour")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def task_slots(spark: SparkSession) -> int:
    """Return the partition count needed to fully use the cluster for compute-heavy work."""
    cores = spark.sparkContext.defaultParallelism
    if is_local(spark):
        return cores
    return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


@contextmanager
def override_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override the Spark config for a short call that snapshots it, such as starting a stream."""
    with _CONF_OVERRIDE_LOCK:
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        _apply_conf(spark, settings)
        try:
            yield
        finally:
            _apply_conf(spark, original_settings)


def _apply_conf(spark: SparkSession, settings: Mapping[str, str | None]) -> None:
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def scratch_folder(spark: SparkSession) -> Folder:
    """Make a folder under `spark.checkpoint.dir` that lasts as long as the application."""
    folder = _unique_scratch_folder(spark)
    folder.create_until_exit()
    return folder


def _unique_scratch_folder(spark: SparkSession) -> Folder:
    return Folder(spark, _checkpoint_root(spark)) / f"kilohour-{uuid.uuid4().hex}"


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="kilohour-"))
    return sc.getCheckpointDir()


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to shared storage and read them back, so the result survives executor loss.

    Uses Parquet rather than `checkpoint()`, which computes its input twice and does not support
    column pruning.
    """
    return _write_and_reload(scratch_folder(rows.sparkSession), rows)


@contextmanager
def materialize_temporarily(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files on context exit. Intended for micro-batches."""
    with _unique_scratch_folder(rows.sparkSession).created_for_block() as folder:
        yield _write_and_reload(folder, rows)


@contextmanager
def materialize_partitioned(
    rows: DataFrame, *columns: str, rows_per_file: int = 0
) -> Iterator[Callable[..., DataFrame]]:
    """Temporarily store `rows` partitioned by integer `columns` and yield a partition reader.

    Looping over the partitions reads each row once and lists only the requested partition's files.
    `rows_per_file` caps the file size to spread compute-heavy rows across read tasks.
    """
    spark = rows.sparkSession
    schema = rows.drop(*columns).schema
    with _unique_scratch_folder(spark).created_for_block() as folder:
        write_options = {"maxRecordsPerFile": rows_per_file} if rows_per_file else {}
        rows.write.options(**write_options).partitionBy(*columns).parquet(
            (folder / "rows").path
        )

        def read_partition(*values: int) -> DataFrame:
            partition_folder = (
                folder / "rows" / "/".join(map("{}={}".format, columns, values))
            )
            if not partition_folder.exists():
                return create_local_dataframe(spark, [], schema)
            return spark.read.schema(schema).parquet(partition_folder.path)

        yield read_partition


def _write_and_reload(folder: Folder, rows: DataFrame) -> DataFrame:
    path = (folder / "rows").path
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small single-partition DataFrame, using Arrow to avoid launching Python tasks."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return spark.createDataFrame(arrow_table, schema).coalesce(1)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` and unpersist them on context exit. Lost partitions are recomputed."""
    # Let AQE coalesce the cached plan; otherwise even a small result keeps every shuffle partition.
    coalesce_conf_key = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    with override_conf(rows.sparkSession, {coalesce_conf_key: "true"}):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps as concurrent Spark jobs; wait for all, then raise the first error."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def run_for_each(
    spark: SparkSession, step: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `step` concurrently on each item of a small collection, such as the two feeds."""
    return run_concurrently(spark, *(partial(step, item) for item in items))
