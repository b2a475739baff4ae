"""Sums of numpy arrays over all rows of a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def summed(rows: DataFrame, of_batch: Callable[[pa.RecordBatch], np.ndarray], size: int, tasks: int = 16) -> np.ndarray:
    """The sum of ``of_batch``, an array of ``size`` numbers, over all batches.

    Each partition adds up its own rows; at most ``tasks`` further sums reach
    the driver, however many partitions there are.
    """

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            total += of_batch(batch)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            for part in batch.column(0):
                total += np.frombuffer(part.as_py())
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    parts = rows.mapInArrow(added, "total binary").repartition(tasks).mapInArrow(merged, "total binary")
    return sum((np.frombuffer(row["total"]) for row in parts.collect()), np.zeros(size))
