"""Helpers for running NumPy on Arrow batches, for computations that are hard to express in SQL."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

import kilohour

# Pickle the package's code by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(kilohour)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply `func` to each non-empty Arrow batch of `df`. Spark limits the batch size."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (func(batch) for batch in batches if batch.num_rows)

    return df.mapInArrow(map_partition, schema)


def flat_values(arrays: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Recursively flatten an array column into a NumPy array, preserving order."""
    return pc.list_flatten(arrays, recursive=True).to_numpy()


def append_columns(
    batch: pa.RecordBatch, **columns: Sequence | pa.Array
) -> pa.RecordBatch:
    """Return a new batch with `columns` appended."""
    return pa.record_batch(dict(zip(batch.column_names, batch.columns)) | columns)
